-- uses: sightings
WITH fields AS (
    SELECT *, unnest(['title', 'date', 'business', 'location', 'salary']) AS field,
           unnest([title, CAST(date AS VARCHAR), business, location, salary]) AS new_value
    FROM sightings
), paired AS (
    SELECT *, lag(new_value) OVER history AS old_value, row_number() OVER history AS sighting_no
    FROM fields WINDOW history AS (PARTITION BY job_link, field ORDER BY seq)
)
SELECT page_id, card_pos, field, job_link, captured_at, old_value, new_value,
       CASE WHEN new_value IS NULL THEN 'erased' WHEN old_value IS NULL THEN 'filled' ELSE 'edited' END AS kind
FROM paired WHERE sighting_no > 1 AND old_value IS DISTINCT FROM new_value
