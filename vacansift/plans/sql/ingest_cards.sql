-- uses: sightings
SELECT job_link, title, date, business, location, salary, logo, source, country, captured_at, page_id,
       card_pos, count(*) OVER (PARTITION BY job_link) AS sightings
FROM sightings
QUALIFY row_number() OVER (PARTITION BY job_link ORDER BY seq DESC) = 1
