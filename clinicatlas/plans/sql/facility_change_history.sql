-- The versions of each facility's contact fields.
WITH marked AS (
    SELECT *, [phone, website, email, practice] IS DISTINCT FROM lag([phone, website, email, practice])
        OVER (PARTITION BY name, address ORDER BY saved_at, record_id) AS changed
    FROM (SELECT DISTINCT * FROM facility_records WHERE website IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY name, address ORDER BY saved_at, record_id) AS version_no
    FROM marked
),
versions AS (
    SELECT *, count(*) OVER (PARTITION BY name, address, version_no) AS sightings FROM numbered QUALIFY changed
)
SELECT record_id, name, address, version_no::INTEGER AS version_no, phone, website, email, practice,
    make_timestamp(epoch_us(saved_at)) AS valid_from,
    lead(valid_from) OVER (PARTITION BY name, address ORDER BY version_no) AS valid_to,
    sightings
FROM versions
