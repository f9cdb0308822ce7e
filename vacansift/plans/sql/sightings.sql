-- uses: normalize_postings
-- The distinct accepted cards, with the order in which they count.
SELECT DISTINCT *, (captured_at, page_id, card_pos) AS seq FROM normalize_postings
