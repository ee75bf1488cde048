-- The rows marked 'not found' that have facilities within 20 miles, by brute force.
WITH facilities AS (
    SELECT * FROM facility_records
    QUALIFY row_number() OVER (PARTITION BY name, address ORDER BY saved_at DESC, record_id DESC) = 1
),
points AS (
    SELECT *,
        try_cast(regexp_extract(latitude, '^[\s\v\x85\pZ]*(-?\d+(\.\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(longitude, '^[\s\v\x85\pZ]*(-?\d+(\.\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE) AS lng
    FROM facilities
    WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0)
),
centres AS (
    SELECT *, latitude AS lat, longitude AS lng FROM place_centres
    WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0)
),
city_centres AS (
    SELECT centre_id, lat, lng,
        list_transform([country, state, city], lambda part:
            lower(regexp_replace(coalesce(part, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))) AS place
    FROM centres
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY centre_id) = 1
),
given_up AS (
    SELECT row_id, country, state, city,
        list_transform([country, state, city], lambda part:
            lower(regexp_replace(coalesce(part, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))) AS place
    FROM work_list
    WHERE ends_with(source_file, 'input.xlsx')
        AND regexp_replace(data, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') = 'not found'
),
distances AS (
    SELECT g.row_id, g.country, g.state, g.city, c.centre_id,
        2 * 3958.8 * asin(sqrt(least(1, pow(sin(radians(p.lat - c.lat) / 2), 2)
            + cos(radians(c.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - c.lng) / 2), 2)))) AS miles
    FROM given_up g JOIN city_centres c USING (place), points p
)
SELECT row_id, country, state, city, centre_id, count(*) AS facilities, min(miles) AS nearest_miles
FROM distances
WHERE miles <= 20
GROUP BY ALL
