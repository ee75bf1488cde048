-- The web hosts that several facilities share.
WITH facilities AS (
    SELECT * FROM facility_records
    QUALIFY row_number() OVER (PARTITION BY name, address ORDER BY saved_at DESC, record_id DESC) = 1
),
hosted AS (
    SELECT country, state, name,
        nullif(regexp_extract(lower(regexp_replace(website, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')),
            '^https?://(?:www\.)?([^/?#:]*)', 1), '') AS host,
        count(*) OVER (PARTITION BY host, name) AS namesakes
    FROM facilities
)
SELECT host, count(*) AS facilities, count(DISTINCT (country, state)) AS states, count(DISTINCT name) AS names,
    first(name ORDER BY namesakes DESC, name) AS top_name
FROM hosted
WHERE host IS NOT NULL
GROUP BY host
HAVING count(*) > 1
