-- uses: checked_cards
WITH cards AS (
    SELECT *, count(*) OVER (PARTITION BY crawl_id) AS judged,
           CASE stage WHEN 'extract' THEN 'broken' WHEN 'validate' THEN 'invalid' ELSE 'saved' END AS outcome
    FROM (SELECT DISTINCT page_id, card_pos, crawl_id, stage, errors FROM checked_cards)
), coded AS (
    SELECT crawl_id, outcome, judged, 'all' AS code FROM cards
    UNION ALL SELECT crawl_id, outcome, judged, unnest(string_split(errors, ',')) FROM cards
)
SELECT crawl_id, outcome, code, count(*) AS cards, count(*) / max(judged) AS share FROM coded GROUP BY ALL
