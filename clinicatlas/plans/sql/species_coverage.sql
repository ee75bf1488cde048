-- The facilities that treat each species, per state.
WITH facilities AS (
    SELECT * FROM facility_records
    QUALIFY row_number() OVER (PARTITION BY name, address ORDER BY saved_at DESC, record_id DESC) = 1
),
named AS (
    SELECT DISTINCT country, state, record_id,
        lower(regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS species
    FROM (SELECT *, unnest(species_treated) AS item FROM facilities)
    WHERE species <> ''
),
states AS (
    SELECT country, state, count(DISTINCT record_id) AS total FROM named GROUP BY ALL
)
SELECT country, state, species, count(*) AS facilities, count(*) / total AS share,
    rank() OVER (PARTITION BY country, state ORDER BY count(*) DESC)::INTEGER AS species_rank
FROM named JOIN states USING (country, state)
GROUP BY country, state, species, total
