-- One status per run and place, from its first four attempts.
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
)
SELECT * REPLACE (make_timestamp(epoch_us(decided_at)) AS decided_at) FROM resolved
