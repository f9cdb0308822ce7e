-- uses: current_documents
SELECT job_link, first(job_link) OVER wording AS original_link, lag(job_link) OVER wording AS previous_link,
       CAST(row_number() OVER wording - 1 AS INT) AS repeat_no,
       CAST(date - lag(date) OVER wording AS INT) AS gap_days,
       source IS NOT DISTINCT FROM lag(source) OVER wording AS same_source
FROM current_documents WHERE comparable AND date IS NOT NULL
WINDOW wording AS (PARTITION BY title_key, business_key, location_key ORDER BY date, doc_id)
QUALIFY repeat_no > 0
