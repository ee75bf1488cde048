-- Null, placeholder, empty and filled values per state and field. A list stands in as one x per item.
WITH cells AS (
    SELECT DISTINCT record_id, country, state, name, address, phone, latitude, longitude, distance, practice,
        website, email, mission,
        repeat('x', len(social_media)) AS social_media, repeat('x', len(veterinarians)) AS veterinarians,
        repeat('x', len(species_treated)) AS species_treated, repeat('x', len(hospital_hours)) AS hospital_hours
    FROM facility_records
)
SELECT country, state, field,
    count(*) AS records,
    count(*) FILTER (cell IS NULL) AS n_null,
    count(*) FILTER (cell = 'N/A') AS n_placeholder,
    count(*) FILTER (regexp_full_match(cell, '[\s\v\x85\pZ]*')) AS n_empty,
    records - n_null - n_placeholder - n_empty AS n_filled,
    n_filled / records AS filled_share
FROM cells UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (record_id, country, state))))
GROUP BY country, state, field
