-- Work-list rows by status per state, per country and overall.
WITH work AS (
    SELECT country, coalesce(state, '') AS state,
        regexp_replace(coalesce(data, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS status
    FROM work_list
    WHERE ends_with(source_file, 'input.xlsx')
),
levels AS (
    SELECT 'state' AS level, country, state, status FROM work
    UNION ALL SELECT 'country', country, '', status FROM work
    UNION ALL SELECT 'all', '', '', status FROM work
)
SELECT level, country, state,
    count(*) AS total,
    count(*) FILTER (status = 'added') AS added,
    count(*) FILTER (status = 'not found') AS not_found,
    count(*) FILTER (status = 'error') AS errors,
    count(*) FILTER (status = '') AS blank,
    total - added - not_found - errors - blank AS other,
    (added + not_found) / total AS done_share
FROM levels
GROUP BY level, country, state
