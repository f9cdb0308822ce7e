-- uses: collapsed_cards
SELECT page_id, card_pos, location, defaulted FROM collapsed_cards
