-- uses: folded_documents, split_locations, parse_salaries
-- The latest document of each link, with its region and yearly pay.
SELECT folded_documents.*, region, annual
FROM folded_documents JOIN split_locations USING (doc_id) JOIN parse_salaries USING (doc_id)
WHERE is_latest
