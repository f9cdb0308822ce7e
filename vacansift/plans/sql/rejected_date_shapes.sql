-- uses: dated_cards
WITH refused AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, date_text) AS alike
    FROM (
        SELECT DISTINCT page_id, card_pos, site_id, captured_at, date_text
        FROM dated_cards WHERE date_error = 'invalid_date'
    )
)
SELECT site_id, regexp_replace(regexp_replace(date_text, '\pL+', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
       count(*) AS cards, count(DISTINCT date_text) AS spellings,
       first(date_text ORDER BY alike DESC, date_text) AS example,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM refused GROUP BY ALL
