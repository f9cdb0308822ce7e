WITH profiles AS (
    SELECT * FROM site_profiles QUALIFY row_number() OVER (PARTITION BY source ORDER BY site_id) = 1
), restamped AS (
    SELECT d, p.logo, p.country,
           trim(replace(trim(regexp_replace(d.title, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')),
                        unwanted_text, '')) AS title
    FROM stored_postings d JOIN profiles p USING (source)
)
SELECT d.doc_id, title, logo, country, concat_ws(',',
           CASE WHEN title IS DISTINCT FROM d.title THEN 'title' END,
           CASE WHEN logo IS DISTINCT FROM d.logo THEN 'logo' END,
           CASE WHEN country IS DISTINCT FROM d.country THEN 'country' END) AS changed
FROM restamped WHERE changed != ''
