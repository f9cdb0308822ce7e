-- Every stored document's link without fragment, session id and tracking parameters.
WITH parts AS (
    SELECT doc_id, split_part(job_link, '#', 1) AS bare,
           regexp_replace(split_part(bare, '?', 1), '(?i);jsessionid=[^/;]*', '', 'g') AS address,
           regexp_extract(address, '(?i)^https?://[^/]*') AS origin,
           CASE WHEN contains(bare, '?') THEN bare[instr(bare, '?') + 1:] ELSE '' END AS query
    FROM stored_postings
)
SELECT doc_id, concat(lower(origin), address[length(origin) + 1:], '?' || nullif(array_to_string(list_filter(
           string_split(query, '&'),
           lambda piece: piece != '' AND split_part(piece, '=', 1) != 'source' AND NOT starts_with(piece, 'utm_')
       ), '&'), '')) AS canonical_link
FROM parts
