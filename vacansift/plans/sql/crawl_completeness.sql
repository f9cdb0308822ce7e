WITH landed AS (
    SELECT crawl_id, 'pages' AS delivery, list(DISTINCT step_no) AS steps
    FROM result_pages WHERE html != '' GROUP BY ALL
    UNION ALL SELECT crawl_id, 'cards', list(DISTINCT step_no) FROM raw_cards GROUP BY ALL
), crawls AS (
    SELECT crawl_id, stop_reason, coalesce(steps, []) AS steps,
           greatest(coalesce(steps_taken, list_max(steps), 0), 0) AS expected
    FROM crawl_runs LEFT JOIN landed USING (crawl_id, delivery)
    WHERE delivery IN ('pages', 'cards')
), gaps AS (
    SELECT *, list_filter(generate_series(1, expected), lambda step: step NOT IN steps) AS lost FROM crawls
)
SELECT crawl_id, expected, CAST(len(lost) AS INT) AS missing, CAST(list_min(lost) AS INT) AS first_missing,
       CASE WHEN missing > 0 THEN 'gaps' WHEN stop_reason = 'finished' THEN 'complete' ELSE 'stopped' END AS status
FROM gaps
