-- uses: compact_store, sightings
WITH candidates AS (
    SELECT job_link, CAST(date_trunc('week', make_timestamp(epoch_us(landed_at))) AS DATE) AS week_start,
           (captured_at, 1, page_id, card_pos) AS recency, salary
    FROM sightings
    QUALIFY row_number() OVER (PARTITION BY job_link, week_start ORDER BY seq DESC) = 1
), history AS (
    SELECT * FROM candidates
    UNION ALL SELECT job_link, DATE '-infinity', (captured_at, 0, 0, 0), salary FROM compact_store
), judged AS (
    SELECT c.week_start, c.recency > h.recency AS wins, h.salary IS NOT NULL AND c.salary IS NULL AS erases
    FROM candidates c LEFT JOIN history h ON h.job_link = c.job_link AND h.week_start < c.week_start
    QUALIFY row_number() OVER (PARTITION BY c.job_link, c.week_start ORDER BY h.recency DESC) = 1
), weeks AS (
    SELECT DISTINCT CAST(date_trunc('week', make_timestamp(epoch_us(landed_at))) AS DATE) AS week_start
    FROM raw_cards
), loads AS (
    SELECT weeks.week_start,
           count(judged.week_start) FILTER (wins IS NULL) AS inserted,
           count(*) FILTER (wins) AS overwritten,
           count(*) FILTER (NOT wins) AS outdated,
           count(*) FILTER (wins AND erases) AS salaries_erased
    FROM weeks LEFT JOIN judged USING (week_start) GROUP BY ALL
)
SELECT *, CAST((SELECT count(*) FROM compact_store) + sum(inserted) OVER (ORDER BY week_start) AS BIGINT)
          AS store_rows
FROM loads
