-- uses: current_documents
WITH settings AS (
    SELECT DISTINCT *, split_part(setting, '=', 1) AS parameter FROM (
        SELECT address, (title_key, business_key, location_key) AS wording,
               lower(regexp_extract(address, '^[A-Za-z]+://([^/?;]*)', 1)) AS host,
               regexp_replace(split_part(address, '?', 1), '^[A-Za-z]+://[^/;]*|;[^/]*', '', 'g') AS path,
               unnest(regexp_extract_all(address, '[?&;]([\w.-]+=[^?&;]*)', 1)) AS setting
        FROM (SELECT *, split_part(job_link, '#', 1) AS address FROM current_documents))
), changes AS (
    SELECT host, parameter, count(DISTINCT (wording, address)) AS links,
           count(DISTINCT (path, wording, setting)) - count(DISTINCT (path, wording)) AS extra_links
    FROM settings GROUP BY ALL
), placed AS (
    SELECT *, list(setting) OVER (
        PARTITION BY address, wording ORDER BY extra_links / links, setting
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS steadier
    FROM settings JOIN changes USING (host, parameter)
), contexts AS (
    SELECT host, parameter, links, extra_links, path, steadier,
           least(count(DISTINCT setting), count(DISTINCT wording)) - 1 AS told_apart
    FROM placed GROUP BY ALL
)
SELECT host, parameter, links, extra_links, CAST(sum(told_apart) AS BIGINT) AS extra_postings,
       extra_links >= 5 AND extra_postings < extra_links AS volatile
FROM contexts GROUP BY host, parameter, links, extra_links
