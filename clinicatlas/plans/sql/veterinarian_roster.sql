-- Each state's veterinarians and the facilities that name them.
WITH facilities AS (
    SELECT * FROM facility_records
    QUALIFY row_number() OVER (PARTITION BY name, address ORDER BY saved_at DESC, record_id DESC) = 1
),
named AS (
    SELECT country, state, record_id, item,
        trim(regexp_replace(lower(split_part(item, ',', 1)), '[\s\v\x85\pZ]+', ' ', 'g')) AS titled,
        if(starts_with(titled, 'dr. '), titled[5:], titled) AS vet
    FROM (SELECT *, unnest(veterinarians) AS item FROM facilities)
)
SELECT country, state, vet, min(item) AS display_name, count(DISTINCT record_id) AS facilities,
    list(DISTINCT record_id ORDER BY record_id) AS record_ids
FROM named
WHERE vet <> ''
GROUP BY ALL
