-- uses: parse_crawl_log, compact_store
WITH logged AS (
    SELECT regexp_extract(message, '''job_link'': ''([^'']*)''', 1) AS job_link,
           count(*) AS saves, max(logged_at) AS last_saved
    FROM parse_crawl_log WHERE starts_with(message, 'Processed and saved:') GROUP BY ALL
)
SELECT job_link, CASE WHEN captured_at IS NULL THEN 'absent' ELSE 'behind' END AS problem,
       saves, last_saved, captured_at AS stored_at
FROM logged LEFT JOIN compact_store USING (job_link)
WHERE job_link != '' AND (captured_at IS NULL OR captured_at < last_saved - INTERVAL 1 HOUR)
