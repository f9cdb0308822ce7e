-- uses: checked_cards
SELECT *, count(*) OVER (PARTITION BY site_id, errors) AS stratum_cards
FROM (
    SELECT DISTINCT page_id, card_pos, site_id, errors, title, date, business, href
    FROM checked_cards WHERE errors IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY site_id, errors ORDER BY sha256(page_id || ':' || card_pos)) <= 20
