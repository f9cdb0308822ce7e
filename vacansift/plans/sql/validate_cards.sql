-- uses: checked_cards
SELECT page_id, card_pos, stage IS NULL AS accepted, stage, errors FROM checked_cards
