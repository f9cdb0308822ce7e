-- Every stored document with its texts collapsed and lower-cased, and whether it is its link's latest.
SELECT *,
       lower(trim(regexp_replace(title, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'))) AS title_key,
       lower(trim(regexp_replace(business, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'))) AS business_key,
       lower(trim(regexp_replace(salary, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'))) AS salary_key,
       trim(regexp_replace(location, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS place,
       lower(place) AS location_key,
       title_key != '' AND business_key != '' AND location_key NOT IN ('', 'not specified') AS comparable,
       row_number() OVER (PARTITION BY job_link ORDER BY captured_at DESC, doc_id DESC) = 1 AS is_latest
FROM stored_postings
