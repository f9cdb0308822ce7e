-- uses: current_documents
WITH terms AS (
    SELECT search, unnest(list_distinct(string_split(search, ' '))) AS word
    FROM unnest(['line cook', 'senior software developer', 'truck driver night shift', 'registered nurse',
                 'farm worker', 'pâtissier']) AS searches (search)
), title_words AS (
    SELECT *, unnest(list_distinct(regexp_extract_all(title_key, '[\pL\p{Nd}]+'))) AS word FROM current_documents
), weights AS (
    SELECT word, ln(1 + (SELECT count(*) FROM current_documents) / count(*)) AS weight
    FROM title_words GROUP BY word
), scores AS (
    SELECT search, doc_id, job_link, title, date, sum(weight) AS score
    FROM terms JOIN title_words USING (word) JOIN weights USING (word) GROUP BY ALL
)
SELECT search, CAST(row_number() OVER best AS INT) AS rank, job_link, title, date, score
FROM scores
WINDOW best AS (PARTITION BY search ORDER BY round(score, 9) DESC, date DESC NULLS LAST, doc_id)
QUALIFY rank <= 20
