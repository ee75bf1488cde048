-- The facilities that only one of two successive saves of a place has.
WITH saves AS (
    SELECT country, state, city, run_id,
        lag(run_id) OVER in_time AS run_before, lead(run_id) OVER in_time AS run_after
    FROM facility_records
    GROUP BY country, state, city, run_id
    WINDOW in_time AS (PARTITION BY country, state, city ORDER BY max(saved_at), run_id)
),
members AS (
    SELECT country, state, city, run_id, run_before, run_after, name, address, min(record_id) AS record_id,
        list(run_id) OVER (PARTITION BY country, state, city, name, address) AS runs_with_it
    FROM facility_records JOIN saves USING (country, state, city, run_id)
    GROUP BY country, state, city, run_id, run_before, run_after, name, address
)
SELECT record_id, 'appeared' AS change, country, state, city, run_id, run_before AS previous_run_id, name, address
FROM members WHERE NOT list_contains(runs_with_it, run_before)
UNION ALL
SELECT record_id, 'vanished', country, state, city, run_after, run_id, name, address
FROM members WHERE NOT list_contains(runs_with_it, run_after)
