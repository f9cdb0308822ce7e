-- uses: checked_cards
SELECT job_link, count(DISTINCT (page_id, card_pos)) AS cards, count(DISTINCT crawl_id) AS crawls,
       max(captured_at) AS last_seen,
       array_to_string(list_sort(list_distinct(flatten(list(string_split(errors, ','))))), ',') AS codes
FROM checked_cards
WHERE job_link != '' AND fault IS NULL AND job_link NOT IN (SELECT job_link FROM stored_postings)
GROUP BY job_link HAVING count(errors) = count(*)
