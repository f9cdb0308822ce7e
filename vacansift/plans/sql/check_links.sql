-- uses: checked_cards
SELECT job_link, fault IS NULL AS valid, fault, count(DISTINCT (page_id, card_pos)) AS cards
FROM checked_cards WHERE job_link != '' GROUP BY ALL
