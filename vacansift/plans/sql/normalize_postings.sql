-- uses: checked_cards
SELECT page_id, card_pos, crawl_id, site_id, captured_at, landed_at, job_link, second_pass AS title,
       posted_on AS date, business_text AS business, location, salary_text AS salary, logo, source, country
FROM checked_cards WHERE stage IS NULL
