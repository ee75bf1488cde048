-- Log lines joined into events.
WITH lines AS (
    SELECT DISTINCT run_id, line_no, collector,
        nullif(regexp_extract(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - ([A-Z]+) - ', 1), '') AS level,
        try_strptime(line[1:23], '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
        regexp_replace(coalesce(line, ''), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - ([A-Z]+) - ', '') AS text
    FROM log_lines
),
owned AS (
    SELECT *, max(line_no) FILTER (level IS NOT NULL) OVER (PARTITION BY run_id ORDER BY line_no) AS head_no FROM lines
)
SELECT run_id, head_no AS line_no,
    first(collector ORDER BY owned.line_no) AS collector,
    first(logged_at ORDER BY owned.line_no) AS logged_at,
    first(level ORDER BY owned.line_no) AS level,
    string_agg(text, chr(10) ORDER BY owned.line_no) AS message,
    count(*)::INTEGER AS line_count
FROM owned
WHERE head_no IS NOT NULL
GROUP BY run_id, head_no
