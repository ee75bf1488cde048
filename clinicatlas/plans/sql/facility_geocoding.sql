-- Each facility's address in parts, its postal area and its best point.
WITH facilities AS (
    SELECT record_id, country,
        regexp_extract(regexp_replace(address, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
            '^([^,]+),([\s\S]+), *([A-Za-z]{2}) +([0-9]{5})$', ['street', 'city', 'state', 'code']) AS found,
        if(found['code'] <> '', list_transform([found['street'], found['city'], found['state'], found['code']],
            lambda part: regexp_replace(part, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), NULL) AS parts,
        try_cast(regexp_extract(latitude, '^[\s\v\x85\pZ]*(-?\d+(\.\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE) AS own_lat,
        try_cast(regexp_extract(longitude, '^[\s\v\x85\pZ]*(-?\d+(\.\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE) AS own_lng,
        abs(own_lat) <= 90 AND abs(own_lng) <= 180 AND (own_lat <> 0 OR own_lng <> 0) AS mapped
    FROM facility_records
    QUALIFY row_number() OVER (PARTITION BY name, address ORDER BY saved_at DESC, record_id DESC) = 1
),
centres AS (
    SELECT *, list_transform([city, state], lambda part:
        lower(regexp_replace(part, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))) AS town
    FROM place_centres
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
)
SELECT record_id, parts[1] AS street, parts[2] AS city, parts[3] AS state, parts[4] AS postal_code, centre_id,
    if(mapped, own_lat, c.latitude) AS lat, if(mapped, own_lng, c.longitude) AS lng,
    CASE WHEN mapped THEN 'listing' WHEN centre_id IS NOT NULL THEN 'centre' ELSE 'none' END AS point_source
FROM facilities f LEFT JOIN centres c ON town[1] = lower(parts[2]) AND town[2] = lower(parts[3])
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY c.postal_code IS DISTINCT FROM parts[4], c.country <> f.country, centre_id
) = 1
