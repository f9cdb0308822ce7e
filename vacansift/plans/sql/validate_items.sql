-- uses: item_fields, link_faults
WITH dated AS (
    SELECT *, regexp_replace(date, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g') AS spaced,
           coalesce(types['date'], 'NULL') NOT IN ('NULL', 'VARCHAR') AS not_text
    FROM item_fields LEFT JOIN link_faults USING (job_link)
), judged AS (
    SELECT item_id, CASE WHEN NOT is_object THEN 'bad_json' ELSE nullif(concat_ws(',',
        CASE WHEN coalesce(title, '') = '' THEN 'missing_title' END,
        CASE WHEN coalesce(date, '') = '' AND NOT not_text THEN 'missing_date' END,
        CASE WHEN coalesce(business, '') = '' THEN 'missing_business' END,
        CASE WHEN coalesce(location, '') = '' THEN 'missing_location' END,
        CASE WHEN coalesce(job_link, '') = '' THEN 'missing_job_link' END,
        CASE WHEN not_text THEN 'date_not_text' END,
        CASE WHEN date != '' AND (NOT regexp_full_match(spaced, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
                                  OR ends_with(spaced, '0000')
                                  OR try_strptime(spaced, '%B %d, %Y') IS NULL) THEN 'invalid_date' END,
        CASE WHEN fault IS NOT NULL THEN 'invalid_link' END), '') END AS errors
    FROM dated
)
SELECT item_id, errors IS NULL AS accepted, errors FROM judged
