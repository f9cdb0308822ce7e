-- uses: checked_cards
WITH parts AS (
    SELECT DISTINCT job_link, regexp_extract(address, '(?s)^([A-Za-z]+)(://[^/?#]*)([^?#]*)\??([^#]*)#?(.*)$',
                                             ['scheme', 'authority', 'path', 'query', 'fragment']) AS part
    FROM checked_cards WHERE job_link != '' AND fault IS NULL
)
SELECT job_link,
       concat(lower(part.scheme), part.authority, regexp_replace(part.path, '(/[^/;]*);$', '\1'),
              '?' || nullif(part.query, ''), '#' || nullif(part.fragment, '')) AS export_link,
       export_link != job_link AS changed
FROM parts
