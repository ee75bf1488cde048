-- The three nearest facilities of each postal area, by brute force.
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
distances AS (
    SELECT c.centre_id, p.record_id, p.name,
        2 * 3958.8 * asin(sqrt(least(1, pow(sin(radians(p.lat - c.lat) / 2), 2)
            + cos(radians(c.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - c.lng) / 2), 2)))) AS miles
    FROM centres c, points p
)
SELECT centre_id, row_number() OVER (PARTITION BY centre_id ORDER BY miles, record_id)::INTEGER AS nearness,
    record_id, name, miles
FROM distances
QUALIFY nearness <= 3
