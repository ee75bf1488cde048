-- The gazetteer's cities that no workbook lists.
WITH listed AS (
    SELECT list_transform([country, state, city], lambda part:
            lower(regexp_replace(coalesce(part, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))) AS place
    FROM work_list
    WHERE ends_with(source_file, 'input.xlsx')
),
areas AS (
    SELECT centre_id, population,
        regexp_replace(country, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS country,
        regexp_replace(state, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS state,
        regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS city,
        list_transform([country, state, city], lambda part:
            lower(regexp_replace(coalesce(part, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))) AS place
    FROM place_centres
)
SELECT min(centre_id) AS centre_id,
    arg_min(country, centre_id) AS country, arg_min(state, centre_id) AS state, arg_min(city, centre_id) AS city,
    count(*) AS areas, sum(population)::BIGINT AS population, '' AS data
FROM areas ANTI JOIN listed USING (place)
WHERE state <> '' AND city <> ''
GROUP BY place
