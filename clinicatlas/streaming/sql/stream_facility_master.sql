-- The current contact fields of each facility, with its sightings.
SELECT record_id, name, address, phone, website, email, practice,
    make_timestamp(epoch_us(min(saved_at) OVER facility)) AS first_seen,
    make_timestamp(epoch_us(max(saved_at) OVER facility)) AS last_seen,
    count(DISTINCT record_id) OVER facility AS sightings
FROM facility_records
WINDOW facility AS (PARTITION BY name, address)
QUALIFY row_number() OVER (facility ORDER BY saved_at DESC, record_id DESC) = 1
