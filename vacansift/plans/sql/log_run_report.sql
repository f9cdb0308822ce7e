-- uses: parse_crawl_log
SELECT crawl_id,
       count(*) FILTER (starts_with(message, 'Processed and saved:')) AS saved,
       count(*) FILTER (starts_with(message, 'Error parsing job details:')) AS broken,
       count(*) FILTER (starts_with(message, 'Error in process_items: Validation Errors:')) AS invalid,
       count(*) FILTER (starts_with(message, 'Error in process_items:')) - invalid AS failed_writes,
       count(*) FILTER (starts_with(message, 'Error in _scrape_pages:')) AS page_errors,
       count(*) FILTER (starts_with(message, 'Error processing item:')) AS false_errors,
       (broken + invalid + failed_writes) / nullif(broken + invalid + failed_writes + saved, 0) AS loss_share,
       (epoch_ms(max(logged_at)) - epoch_ms(min(logged_at))) // 1000 AS seconds
FROM parse_crawl_log GROUP BY crawl_id
