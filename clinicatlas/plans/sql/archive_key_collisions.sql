-- The places that share their archive key with another place.
WITH work AS (
    SELECT row_id, source_file, country, row_no,
        coalesce(city, '') AS city, coalesce(state, '') AS state, coalesce(data, '') AS data
    FROM work_list
)
SELECT country, state, city,
    city || '_' || state AS place_key,
    count(*) OVER (PARTITION BY city || '_' || state) AS places_sharing,
    count(*) AS work_rows
FROM work
GROUP BY country, state, city
QUALIFY places_sharing > 1
