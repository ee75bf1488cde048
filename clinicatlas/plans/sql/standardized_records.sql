-- Each record with defaults for the detail fields that were never set.
SELECT DISTINCT record_id, name, address, phone, latitude, longitude, distance, practice,
    coalesce(website, 'N/A') AS website,
    coalesce(email, 'N/A') AS email,
    coalesce(social_media, []) AS social_media,
    coalesce(veterinarians, []) AS veterinarians,
    coalesce(species_treated, []) AS species_treated,
    coalesce(hospital_hours, []) AS hospital_hours,
    coalesce(mission, 'N/A') AS mission,
    list_sum([r.website IS NULL, r.email IS NULL, r.social_media IS NULL, r.veterinarians IS NULL,
        r.species_treated IS NULL, r.hospital_hours IS NULL, r.mission IS NULL]::INTEGER[])::INTEGER AS defaults_filled,
    r.website IS NOT NULL AS detail_found
FROM facility_records r
