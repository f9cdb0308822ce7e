-- uses: checked_cards
SELECT page_id, card_pos, job_link, first_pass AS title, date_stripped AS date, business_text AS business,
       location, salary_text AS salary, logo, source, country
FROM checked_cards WHERE broken IS NULL
