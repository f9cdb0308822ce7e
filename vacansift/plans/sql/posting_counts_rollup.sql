-- uses: current_documents
SELECT CAST(3 - bit_count(grouping(country, region, week_start)) AS INT) AS level, country, region, week_start,
       count(*) AS postings, count(DISTINCT nullif(business_key, '')) AS employers,
       count(*) FILTER (salary_key != '') AS with_salary
FROM (SELECT *, CAST(date_trunc('week', date) AS DATE) AS week_start FROM current_documents)
GROUP BY ROLLUP (country, region, week_start) HAVING count(*) > 0
