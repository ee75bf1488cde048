-- DBSCAN with a radius of 3 miles and 5 neighbours, by brute force.
WITH RECURSIVE facilities AS (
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
near AS (
    SELECT c.record_id, p.record_id AS other
    FROM points c, points p
    WHERE 2 * 3958.8 * asin(sqrt(least(1, pow(sin(radians(p.lat - c.lat) / 2), 2)
            + cos(radians(c.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - c.lng) / 2), 2)))) <= 3
),
counted AS (
    SELECT record_id, count(*) AS neighbours FROM near GROUP BY ALL
),
reached (record_id, from_core) AS (
    SELECT record_id, record_id FROM counted WHERE neighbours >= 5
    UNION
    SELECT other, from_core
    FROM reached JOIN counted USING (record_id) JOIN near USING (record_id)
    WHERE neighbours >= 5
)
SELECT record_id, neighbours,
    CASE WHEN neighbours >= 5 THEN 'core' WHEN min(from_core) IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
    min(from_core) AS cluster_id
FROM counted LEFT JOIN reached USING (record_id)
GROUP BY record_id, neighbours
