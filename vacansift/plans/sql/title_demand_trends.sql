-- uses: current_documents
WITH counts AS (
    SELECT title_key AS title, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS postings
    FROM current_documents WHERE title_key != '' AND date IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT title, month, coalesce(postings, 0) AS postings, coalesce(postings, 0) / total AS share
    FROM (SELECT title FROM counts GROUP BY title HAVING sum(postings) >= 10)
    CROSS JOIN (SELECT month, sum(postings) AS total FROM counts GROUP BY month)
    LEFT JOIN counts USING (title, month)
)
SELECT g.*, p.share AS previous_share, g.share / nullif(p.share, 0) AS growth
FROM grid g LEFT JOIN grid p ON p.title = g.title AND p.month + INTERVAL 1 MONTH = g.month
