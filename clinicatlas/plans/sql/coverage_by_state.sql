-- The people of each state within 20 miles of a facility, by brute force.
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
    SELECT c.centre_id, p.record_id, p.name, p.practice,
        2 * 3958.8 * asin(sqrt(least(1, pow(sin(radians(p.lat - c.lat) / 2), 2)
            + cos(radians(c.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - c.lng) / 2), 2)))) AS miles
    FROM centres c, points p
),
covered AS (
    SELECT centre_id, coalesce(bool_or(practice = 'emergency'), false) AS emergency
    FROM distances WHERE miles <= 20 GROUP BY ALL
)
SELECT country, state, count(*) AS centres, count(emergency) AS covered_centres,
    coalesce(sum(population), 0)::BIGINT AS population,
    coalesce(sum(population) FILTER (emergency IS NOT NULL), 0)::BIGINT AS covered_population,
    coalesce(sum(population) FILTER (emergency), 0)::BIGINT AS emergency_population,
    covered_population / nullif(sum(population), 0) AS covered_share
FROM centres LEFT JOIN covered USING (centre_id)
GROUP BY country, state
