-- uses: authority_patterns
-- Each distinct link of a site, resolved by the steps of RFC 3986, section 5.2.
WITH texts AS (
    SELECT href AS text FROM raw_cards WHERE href IS NOT NULL UNION SELECT base_url FROM site_profiles
), split AS (
    SELECT text, regexp_extract(
               regexp_replace(text, '^[\x00-\x20]+|[\t\r\n]', '', 'g'),
               '(?s)^([A-Za-z][A-Za-z0-9+.-]*:|)(//[^/?#]*|)([^?#]*)\??([^#]*)#?(.*)$',
               ['scheme', 'authority', 'path', 'query', 'fragment']) AS part
    FROM texts
), parts AS (
    SELECT text, lower(part.scheme) AS scheme, part.authority[3:] AS authority,
           regexp_replace(part.path, '(^|/)([^/;]*);$', '\1\2') AS path, part.query, part.fragment
    FROM split
), merged AS (
    SELECT site_id, href, base_url, r, b,
           string_split((CASE WHEN starts_with(r.path, '/') THEN r.path
                              ELSE regexp_replace('/' || regexp_replace(b.path, '[^/]*$', '') || r.path,
                                                  '/+', '/', 'g') END)[2:], '/') AS segments
    FROM (SELECT DISTINCT site_id, href FROM raw_cards)
    JOIN site_profiles USING (site_id)
    JOIN parts r ON r.text = href
    JOIN parts b ON b.text = base_url
), walked AS (
    SELECT *, list_reduce(list_prepend('', segments), lambda done, segment: CASE segment
                  WHEN '.' THEN done
                  WHEN '..' THEN regexp_replace(done, '/[^/]*$', '')
                  ELSE done || '/' || segment END)
              || CASE WHEN segments[-1] IN ('.', '..') THEN '/' ELSE '' END AS clean_path
    FROM merged
)
SELECT site_id, href, CASE
    WHEN starts_with(href, 'http') THEN href
    WHEN href = '' THEN base_url
    WHEN NOT regexp_full_match(r.authority, '[\w.:]*') AND NOT regexp_full_match(r.authority, well_formed)
        THEN NULL
    WHEN r.scheme NOT IN ('', b.scheme) THEN href
    ELSE concat(
        b.scheme, '//',
        CASE WHEN r.authority != '' THEN r.authority || r.path
             WHEN r.path = '' THEN b.authority || b.path
             ELSE b.authority || clean_path END,
        '?' || nullif(CASE WHEN r.authority || r.path || r.query = '' THEN b.query ELSE r.query END, ''),
        '#' || nullif(r.fragment, ''))
    END AS job_link
FROM walked, authority_patterns
