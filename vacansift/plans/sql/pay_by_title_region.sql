-- uses: current_documents
SELECT title_key AS title, region, count(*) AS postings, count(annual) AS priced,
       quantile_cont(annual, 0.25) AS p25, quantile_cont(annual, 0.5) AS median, quantile_cont(annual, 0.75) AS p75
FROM current_documents WHERE title_key != '' AND region IS NOT NULL
GROUP BY ALL HAVING priced >= 3
