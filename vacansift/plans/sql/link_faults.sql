-- uses: resolved_hrefs, item_fields, authority_patterns
-- Every link of the cards, the queue and the store, and why it is no web address.
WITH links AS (
    SELECT job_link FROM resolved_hrefs
    UNION SELECT job_link FROM item_fields
    UNION SELECT job_link FROM stored_postings
), parts AS (
    SELECT job_link, regexp_replace(job_link, '^[\x00-\x20]+|[\t\r\n]', '', 'g') AS address,
           regexp_extract(address, '^[A-Za-z]+://([^/?#]*)', 1) AS authority
    FROM links WHERE job_link != ''
)
SELECT job_link, address, CASE
    WHEN NOT regexp_matches(address, '^[Hh][Tt][Tt][Pp][Ss]?:') THEN 'scheme'
    WHEN authority = '' THEN 'no_authority'
    WHEN regexp_full_match(authority, '[\w.:]*') THEN NULL
    WHEN NOT regexp_full_match(authority, well_formed) THEN 'bad_authority' END AS fault
FROM parts, authority_patterns
