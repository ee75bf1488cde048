-- Search outcomes per country in one-hour windows that start every 15 minutes.
SELECT make_timestamp((epoch_us(attempted_at) // 900000000 - quarters_back) * 900000000) AS window_start,
    country,
    count(*) AS attempts,
    count(*) FILTER (outcome IN ('yes', 'no')) AS answered,
    count(*) FILTER (outcome = 'unverified') AS unverified,
    attempts - answered - unverified AS failed,
    (unverified + failed) / attempts AS failure_share
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM (SELECT DISTINCT * FROM search_attempts))
GROUP BY window_start, country
