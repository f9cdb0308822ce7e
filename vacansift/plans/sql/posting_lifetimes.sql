-- uses: sightings
WITH last_full AS (
    SELECT * FROM crawl_runs WHERE delivery = 'cards' AND stop_reason = 'finished'
    QUALIFY row_number() OVER (PARTITION BY site_id, start_url ORDER BY started_at DESC, crawl_id DESC) = 1
)
SELECT job_link, first(s.site_id ORDER BY seq DESC) AS site_id,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       count(DISTINCT r.crawl_id) AS crawls, count(DISTINCT (r.site_id, r.start_url)) AS searches,
       CASE WHEN bool_or(f.crawl_id = r.crawl_id) THEN 'listed'
            WHEN count(f.crawl_id) = count(*) AND min(f.started_at) > last_seen THEN 'gone'
            ELSE 'unknown' END AS status
FROM sightings s
JOIN crawl_runs r ON r.crawl_id = s.crawl_id
LEFT JOIN last_full f ON f.site_id = r.site_id AND f.start_url = r.start_url
GROUP BY job_link
