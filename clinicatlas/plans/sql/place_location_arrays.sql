-- The records of each run and place as one ordered array.
SELECT run_id, country, state, city,
    city || '_' || state AS place_key,
    make_timestamp(epoch_us(max(saved_at)))::DATE AS day,
    count(*)::INTEGER AS entry_count,
    list(struct_pack(name, address, phone, lat := latitude, lng := longitude, distance, icon := practice)
        ORDER BY pos, record_id) AS locations
FROM (SELECT DISTINCT * FROM facility_records)
GROUP BY run_id, country, state, city
