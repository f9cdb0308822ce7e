-- uses: current_documents
SELECT job_link, title_key AS title, salary, annual, median(annual) OVER titles AS title_median,
       CASE WHEN annual > 3 * title_median THEN 'high' WHEN annual < title_median / 3 THEN 'low' END AS direction
FROM current_documents WHERE title_key != '' AND annual IS NOT NULL
WINDOW titles AS (PARTITION BY title_key)
QUALIFY count(*) OVER titles >= 3 AND direction IS NOT NULL
