-- uses: checked_cards
SELECT page_id, card_pos, first_pass, second_pass FROM checked_cards
