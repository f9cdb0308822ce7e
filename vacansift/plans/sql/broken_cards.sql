-- uses: checked_cards
SELECT page_id, card_pos, site_id, href, broken AS error FROM checked_cards WHERE broken IS NOT NULL
