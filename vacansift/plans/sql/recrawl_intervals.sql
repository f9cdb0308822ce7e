-- uses: checked_cards
WITH parts AS (
    SELECT crawl_id, step_no, job_link, split_part(job_link, '#', 1) AS bare,
           regexp_replace(split_part(bare, '?', 1), '(?i);jsessionid=[^/;]*', '', 'g') AS address,
           regexp_extract(address, '(?i)^https?://[^/]*') AS origin,
           CASE WHEN contains(bare, '?') THEN bare[instr(bare, '?') + 1:] ELSE '' END AS query
    FROM (SELECT crawl_id, step_no, job_link FROM checked_cards)
), seen AS (
    SELECT crawl_id, list(DISTINCT step_no) AS steps,
           list(DISTINCT (lower(origin) || address[length(origin) + 1:], list_filter(
               string_split(query, '&'),
               lambda piece: piece != '' AND split_part(piece, '=', 1) != 'source' AND NOT starts_with(piece, 'utm_')
           ))) FILTER (WHERE job_link IS NOT NULL) AS links
    FROM parts GROUP BY crawl_id
), pairs AS (
    SELECT site_id, start_url, len(links) AS listed,
           len(list_intersect(links, coalesce(lag(links) OVER search, []))) AS kept,
           (epoch_us(started_at) - lag(epoch_us(started_at)) OVER search) / 86400000000 AS gap_days
    FROM crawl_runs JOIN seen USING (crawl_id)
    WHERE delivery = 'cards' AND stop_reason = 'finished' AND steps_taken > 0
      AND len(list_filter(steps, lambda step: step BETWEEN 1 AND steps_taken)) = steps_taken
    WINDOW search AS (PARTITION BY site_id, start_url ORDER BY started_at, crawl_id)
)
SELECT site_id, start_url, count(*) AS comparisons, avg(gap_days) AS current_days,
       (2 * sum(listed - kept) + 1) / (2 * sum(listed) + 2) AS new_share,
       current_days * ln(0.9) / ln(1 - new_share) AS advised_days
FROM pairs WHERE gap_days > 0 AND listed > 0 GROUP BY site_id, start_url
