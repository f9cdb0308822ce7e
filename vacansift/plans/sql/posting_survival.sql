-- uses: posting_lifetimes
WITH durations AS (
    SELECT site_id, CAST((epoch_us(last_seen) - epoch_us(first_seen)) // 86400000000 AS INT) AS days,
           count(*) FILTER (status = 'gone') AS ended, count(*) FILTER (status != 'gone') AS censored
    FROM posting_lifetimes GROUP BY ALL
), risks AS (
    SELECT site_id, days,
           CAST(sum(ended + censored) OVER (PARTITION BY site_id ORDER BY days DESC) AS BIGINT) AS at_risk,
           ended, censored
    FROM durations
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY site_id ORDER BY days) AS survival FROM risks
