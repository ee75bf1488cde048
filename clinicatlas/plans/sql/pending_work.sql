-- The work-list rows that still need a search, numbered per sheet.
WITH work AS (
    SELECT row_id, source_file, country, row_no,
        coalesce(city, '') AS city, coalesce(state, '') AS state, coalesce(data, '') AS data
    FROM work_list
)
SELECT *, row_number() OVER (PARTITION BY source_file, country ORDER BY row_no, row_id)::INTEGER AS queue_no
FROM work
WHERE ends_with(source_file, 'input.xlsx')
    AND regexp_replace(data, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') NOT IN ('added', 'not found')
