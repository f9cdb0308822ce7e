WITH split AS (
    SELECT DISTINCT *, regexp_extract(
        line, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) \[([^\]]+)\] (DEBUG|INFO|WARNING|ERROR|CRITICAL): (.*)$',
        ['stamp', 'logger', 'level', 'rest']) AS part
    FROM crawl_log
), timed AS (
    SELECT *, CASE WHEN part.stamp >= '0001' THEN try_strptime(part.stamp, '%Y-%m-%d %H:%M:%S') END AS stamp
    FROM split
), owned AS (
    SELECT *, max(line_no) FILTER (stamp IS NOT NULL) OVER (PARTITION BY crawl_id ORDER BY line_no) AS head
    FROM timed
)
SELECT crawl_id, head AS line_no, make_timestamptz(epoch_us(min(stamp))) AS logged_at,
       arg_min(part.logger, owned.line_no) AS logger, arg_min(part.level, owned.line_no) AS level,
       string_agg(CASE WHEN stamp IS NULL THEN line ELSE part.rest END, chr(10) ORDER BY owned.line_no) AS message,
       CAST(count(*) AS INT) AS lines
FROM owned WHERE head IS NOT NULL GROUP BY crawl_id, head
