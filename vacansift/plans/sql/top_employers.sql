-- uses: current_documents
WITH titles AS (
    SELECT region, business_key, title_key, count(*) AS alike
    FROM current_documents WHERE region IS NOT NULL AND business_key != '' GROUP BY ALL
), employers AS (
    SELECT region, business_key AS business, CAST(sum(alike) AS BIGINT) AS postings,
           first(title_key ORDER BY alike DESC, title_key) FILTER (title_key != '') AS top_title
    FROM titles GROUP BY ALL
)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY postings DESC, business) AS INT) AS rank,
       business, postings, postings / sum(postings) OVER (PARTITION BY region) AS share, top_title
FROM employers QUALIFY rank <= 10
