SELECT job_link, title, date, business, location, salary, logo, source, country, captured_at, review_note,
       doc_id, count(*) OVER (PARTITION BY job_link) AS copies
FROM stored_postings
QUALIFY row_number() OVER (PARTITION BY job_link ORDER BY captured_at DESC, doc_id DESC) = 1
