-- uses: sightings
SELECT job_link, title, date, business, location, salary, captured_at,
       CASE WHEN landed_at < instant THEN 'current'
            WHEN min(landed_at) OVER (PARTITION BY job_link) < instant THEN 'older'
            ELSE 'unknown' END AS known_then
FROM sightings, (SELECT TIMESTAMPTZ '2024-07-01 00:00:00+00' AS instant)
WHERE captured_at < instant
QUALIFY row_number() OVER (PARTITION BY job_link ORDER BY seq DESC) = 1
