-- The backups before and after a merge of statuses, and the live list restored from the first.
WITH tries AS (
    SELECT *,
        row_number() OVER (PARTITION BY run_id, country, state, city ORDER BY attempt, attempt_id) AS try_no,
        coalesce(outcome IN ('no', 'exception') OR (outcome = 'yes' AND list_ok), false) AS stops,
        CASE WHEN outcome = 'yes' THEN if(list_ok, 'added', NULL)
             WHEN outcome = 'exception' THEN 'error'
             ELSE 'not found' END AS sets
    FROM (SELECT DISTINCT * FROM search_attempts)
),
bounded AS (
    SELECT *, least(4, min(try_no) FILTER (stops) OVER (PARTITION BY run_id, country, state, city)) AS used
    FROM tries
),
resolved AS (
    SELECT run_id, country, state, city,
        arg_max(sets, try_no) FILTER (try_no <= used AND sets IS NOT NULL) AS status,
        arg_max(attempt_id, try_no) FILTER (try_no <= used AND sets IS NOT NULL) AS deciding_attempt_id,
        arg_max(attempted_at, try_no) FILTER (try_no <= used AND sets IS NOT NULL) AS decided_at,
        count(*) FILTER (try_no <= used)::INTEGER AS attempts_used,
        count(*) AS attempts_seen
    FROM bounded
    GROUP BY ALL
),
latest AS (
    SELECT * FROM resolved WHERE status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, state, city ORDER BY decided_at DESC, deciding_attempt_id DESC) = 1
),
work AS (
    SELECT row_id, source_file, country, row_no,
        coalesce(city, '') AS city, coalesce(state, '') AS state, coalesce(data, '') AS data
    FROM work_list
),
merged AS (
    SELECT w.*, coalesce(l.status, w.data) AS new_data, l.run_id
    FROM work w
    LEFT JOIN latest l ON (w.country, w.state, w.city) = (l.country, l.state, l.city)
        AND ends_with(source_file, 'input.xlsx')
        AND regexp_replace(data, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') NOT IN ('added', 'not found')
)
SELECT 'v1' AS snapshot, * FROM work
UNION ALL SELECT 'v2', row_id, source_file, country, row_no, city, state, new_data FROM merged
UNION ALL SELECT 'live', * FROM work
