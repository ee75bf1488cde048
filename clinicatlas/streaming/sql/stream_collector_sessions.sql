-- Each collector's stretches of log lines without a silence of more than 30 minutes.
WITH lines AS (
    SELECT DISTINCT run_id, line_no, collector,
        nullif(regexp_extract(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - ([A-Z]+) - ', 1), '') AS level,
        try_strptime(line[1:23], '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
        regexp_replace(coalesce(line, ''), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - ([A-Z]+) - ', '') AS text
    FROM log_lines
),
gaps AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY collector ORDER BY logged_at) AS silence
    FROM lines
    WHERE level IS NOT NULL AND logged_at IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (silence > INTERVAL 30 MINUTE) OVER (PARTITION BY collector ORDER BY logged_at) AS session_no
    FROM gaps
)
SELECT collector, min(logged_at) AS session_start, max(logged_at) AS session_end,
    count(*) AS lines, count(*) FILTER (level = 'ERROR') AS errors, count(DISTINCT run_id) AS runs
FROM numbered
GROUP BY collector, session_no
