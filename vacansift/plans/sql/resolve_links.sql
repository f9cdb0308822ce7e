-- uses: checked_cards
SELECT page_id, card_pos, job_link, link_error AS error FROM checked_cards
