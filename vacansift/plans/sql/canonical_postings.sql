-- uses: canonical_links
SELECT canonical_link, doc_id, job_link, title, salary,
       count(*) OVER variants AS documents, count(DISTINCT job_link) OVER variants AS links
FROM stored_postings JOIN canonical_links USING (doc_id)
WINDOW variants AS (PARTITION BY canonical_link)
QUALIFY row_number() OVER (variants ORDER BY captured_at DESC, doc_id DESC) = 1
