-- Every raw card with its texts collapsed, and its date and location stripped.
WITH joined AS (
    SELECT *, list_filter(location_parts, lambda part: part IS NOT NULL) AS parts FROM raw_cards
)
SELECT * EXCLUDE (parts),
       trim(regexp_replace(title, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS title_text,
       trim(regexp_replace(date, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS date_text,
       trim(regexp_replace(business, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS business_text,
       trim(regexp_replace(salary, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS salary_text,
       trim(regexp_replace(href, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS href_text,
       regexp_replace(date, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS date_stripped,
       coalesce(len(parts), 0) = 0 AS defaulted,
       CASE WHEN defaulted THEN 'Not specified'
            ELSE regexp_replace(array_to_string(parts, ' '),
                                '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
       END AS location
FROM joined
