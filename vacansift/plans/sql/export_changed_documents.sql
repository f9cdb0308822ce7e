-- uses: compact_store, sightings
WITH versions AS (
    SELECT job_link, title, date, business, location, salary, logo, source, country,
           (captured_at, 0, 0, 0) AS seq, true AS is_early
    FROM compact_store
    UNION ALL
    SELECT job_link, title, date, business, location, salary, logo, source, country,
           (captured_at, 1, page_id, card_pos), landed < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    FROM sightings JOIN (SELECT DISTINCT page_id, card_pos, landed_at AS landed FROM raw_cards) USING (page_id, card_pos)
), earlier AS (
    SELECT * EXCLUDE (seq, is_early) FROM versions WHERE is_early
    QUALIFY row_number() OVER (PARTITION BY job_link ORDER BY seq DESC) = 1
), latest AS (
    SELECT * EXCLUDE (seq, is_early) FROM versions
    QUALIFY row_number() OVER (PARTITION BY job_link ORDER BY seq DESC) = 1
)
SELECT * REPLACE (CAST(date AS VARCHAR) AS date),
       CASE WHEN job_link IN (SELECT job_link FROM earlier) THEN 'changed' ELSE 'inserted' END AS action
FROM (FROM latest EXCEPT FROM earlier)
