-- uses: checked_cards
WITH pool AS (
    SELECT *, regexp_replace(date_text, '^Posted on ', '') AS rest,
           CASE WHEN errors IS NULL THEN posted_on
                WHEN regexp_full_match(rest, '[A-Za-z]+ [0-9]{1,2}, ?[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND NOT contains(rest, '0000')
                THEN CAST(try_strptime(replace(rest, ', ', ','), ['%B %d,%Y', '%b %d,%Y', '%Y-%m-%d']) AS DATE)
           END AS day
    FROM checked_cards WHERE errors IS NULL OR errors = 'invalid_date'
)
SELECT job_link, second_pass AS title, day AS date, business_text AS business, location,
       salary_text AS salary, logo, source, country, captured_at,
       bool_and(errors IS NOT NULL) OVER (PARTITION BY job_link) AS is_new
FROM pool WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_link ORDER BY captured_at DESC, page_id DESC, card_pos DESC) = 1
        AND errors IS NOT NULL
