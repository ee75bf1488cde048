-- Each record's typed coordinates and distance, with a verdict.
WITH typed AS (
    SELECT DISTINCT record_id,
        try_cast(regexp_extract(latitude, '^[\s\v\x85\pZ]*(-?\d+(\.\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(longitude, '^[\s\v\x85\pZ]*(-?\d+(\.\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE) AS lng,
        try_cast(regexp_extract(distance, '^[\s\v\x85\pZ]*(\d+(\.\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE) AS miles,
        CASE WHEN list_bool_or([regexp_full_match(coalesce(raw, ''), '[\s\v\x85\pZ]*(N/A)?[\s\v\x85\pZ]*')
                                FOR raw IN [latitude, longitude]]) THEN 'missing'
             WHEN lat IS NULL OR lng IS NULL THEN 'not_a_number'
             WHEN abs(lat) > 90 OR abs(lng) > 180 THEN 'out_of_range'
             WHEN lat = 0 AND lng = 0 THEN 'zero'
             ELSE 'ok' END AS verdict
    FROM facility_records
)
SELECT record_id, verdict, if(verdict = 'ok', lat, NULL) AS lat, if(verdict = 'ok', lng, NULL) AS lng,
    miles AS distance_miles
FROM typed
