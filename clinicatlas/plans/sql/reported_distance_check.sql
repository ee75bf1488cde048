-- Each record's reported distance beside the one computed from its city's centre.
WITH records AS (
    SELECT DISTINCT record_id,
        try_cast(regexp_extract(latitude, '^[\s\v\x85\pZ]*(-?\d+(\.\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(longitude, '^[\s\v\x85\pZ]*(-?\d+(\.\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE) AS lng,
        try_cast(regexp_extract(distance, '^[\s\v\x85\pZ]*(\d+(\.\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE) AS miles,
        list_transform([country, state, city], lambda part:
            lower(regexp_replace(coalesce(part, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))) AS place
    FROM facility_records
    WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0) AND miles IS NOT NULL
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
compared AS (
    SELECT record_id, centre_id, miles AS reported_miles,
        2 * 3958.8 * asin(sqrt(least(1, pow(sin(radians(p.lat - c.lat) / 2), 2)
            + cos(radians(c.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - c.lng) / 2), 2)))) AS computed_miles
    FROM records p JOIN city_centres c USING (place)
)
SELECT *, abs(reported_miles - computed_miles) > 0.5 AS mismatch, reported_miles > 20 AS outside_radius FROM compared
