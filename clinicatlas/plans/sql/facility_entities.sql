-- The records linked by chains of shared phone and listing keys, by transitive closure.
WITH RECURSIVE cleaned AS (
    SELECT DISTINCT record_id,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
        lower(regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS name,
        lower(regexp_replace(address, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS address
    FROM facility_records
),
keyed AS (
    SELECT record_id, [right(digits, 10)] AS link FROM cleaned WHERE regexp_full_match(digits, '1?\d{10}')
    UNION ALL
    SELECT record_id, [name, address] FROM cleaned WHERE name NOT IN ('', 'n/a') AND address NOT IN ('', 'n/a')
),
edges AS (
    SELECT DISTINCT a.record_id, b.record_id AS other FROM keyed a JOIN keyed b USING (link)
),
reached (record_id, origin) AS (
    SELECT record_id, record_id FROM cleaned
    UNION
    SELECT other, origin FROM reached JOIN edges USING (record_id)
)
SELECT record_id, min(origin) AS entity_id, count(*) AS entity_size FROM reached GROUP BY record_id
