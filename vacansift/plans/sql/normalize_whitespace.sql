-- uses: collapsed_cards
SELECT page_id, card_pos, title_text AS title, business_text AS business, salary_text AS salary
FROM collapsed_cards
