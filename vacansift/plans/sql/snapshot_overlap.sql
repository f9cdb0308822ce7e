WITH cards AS (
    SELECT *, min(step_no) OVER (PARTITION BY crawl_id, href) AS first_step
    FROM (SELECT DISTINCT page_id, card_pos, crawl_id, step_no, href FROM raw_cards)
), steps AS (
    SELECT crawl_id, step_no, count(*) AS cards, count(DISTINCT href) AS links,
           count(DISTINCT href) FILTER (first_step = step_no) AS new_links
    FROM cards GROUP BY ALL
)
SELECT *, CAST(sum(new_links) OVER (PARTITION BY crawl_id ORDER BY step_no) AS BIGINT) AS links_so_far,
       1 - new_links / nullif(links, 0) AS repeat_share
FROM steps
