-- uses: sightings
WITH seen AS (
    SELECT crawl_id, list(DISTINCT job_link) AS links FROM sightings GROUP BY ALL
), pairs AS (
    SELECT crawl_id, lag(crawl_id) OVER search AS previous_crawl_id,
           coalesce(links, []) AS own, coalesce(lag(links) OVER search, []) AS earlier
    FROM crawl_runs LEFT JOIN seen USING (crawl_id)
    WHERE delivery = 'cards' AND stop_reason = 'finished'
    WINDOW search AS (PARTITION BY site_id, start_url ORDER BY started_at, crawl_id)
), compared AS (
    SELECT *, len(list_intersect(own, earlier)) AS kept FROM pairs WHERE previous_crawl_id IS NOT NULL
)
SELECT crawl_id, previous_crawl_id, len(own) - kept AS added, kept, len(earlier) - kept AS removed
FROM compared
