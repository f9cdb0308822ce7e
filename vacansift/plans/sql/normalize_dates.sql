-- uses: dated_cards
SELECT page_id, card_pos, posted_on AS date, date_error AS error FROM dated_cards
