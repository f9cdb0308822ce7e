-- uses: folded_documents
-- Every true pair of near-duplicate postings, by comparing all wordings of a place.
WITH variants AS (
    SELECT min(doc_id) AS doc_id, location_key, title_key || ' ' || business_key AS text
    FROM folded_documents WHERE comparable GROUP BY title_key, business_key, location_key
), sets AS (
    SELECT doc_id, location_key, list_distinct([text[start:start + 2] FOR start IN range(1, length(text) - 1)]) AS grams
    FROM variants
), grams AS (
    SELECT doc_id, location_key, len(grams) AS size, unnest(grams) AS gram FROM sets
)
SELECT a.doc_id AS left_doc_id, b.doc_id AS right_doc_id,
       count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM grams a JOIN grams b ON a.location_key = b.location_key AND a.gram = b.gram AND a.doc_id < b.doc_id
GROUP BY ALL HAVING similarity >= 0.8
