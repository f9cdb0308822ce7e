-- uses: sightings
WITH flagged AS (
    SELECT *, (title, date, business, location, salary) IS DISTINCT FROM
              lag((title, date, business, location, salary)) OVER (PARTITION BY job_link ORDER BY seq) AS differs
    FROM sightings
), numbered AS (
    SELECT *, CAST(count(*) FILTER (differs) OVER (PARTITION BY job_link ORDER BY seq) AS INT) AS version
    FROM flagged
)
SELECT job_link, version, title, date, business, location, salary, min(captured_at) AS valid_from,
       lead(min(captured_at)) OVER (PARTITION BY job_link ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY job_link, version, title, date, business, location, salary
