-- Each turn at a work-list row, from the first lines of its events.
WITH lines AS (
    SELECT DISTINCT run_id, line_no, collector,
        nullif(regexp_extract(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - ([A-Z]+) - ', 1), '') AS level,
        try_strptime(line[1:23], '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
        regexp_replace(coalesce(line, ''), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - ([A-Z]+) - ', '') AS text
    FROM log_lines
),
owned AS (
    SELECT *,
        max(line_no) FILTER (regexp_matches(text, '^[0-9]+\. --> '))
            OVER (PARTITION BY run_id ORDER BY line_no) AS head_no
    FROM lines
    WHERE level IS NOT NULL
)
SELECT run_id, head_no AS line_no,
    first(collector ORDER BY owned.line_no) AS collector,
    regexp_extract(first(text ORDER BY owned.line_no), '^[0-9]+\. --> (.*)', 1) AS place_text,
    first(logged_at ORDER BY owned.line_no) AS started_at,
    epoch_ms(max(logged_at)) - epoch_ms(started_at) AS duration_ms,
    count(*) FILTER (starts_with(text, 'Searching for: ')) AS searches,
    count(*) FILTER (starts_with(text, 'Extraction status ---> True')) AS details_ok,
    count(*) FILTER (starts_with(text, 'Extraction status ---> False')) AS details_failed,
    count(*) FILTER (level = 'ERROR') AS errors,
    bool_or(starts_with(text, 'Data successfully saved')) AS saved
FROM owned
WHERE head_no IS NOT NULL
GROUP BY run_id, head_no
