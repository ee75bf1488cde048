-- Each captured page once, with its verdict.
WITH captures AS (
    SELECT 'search' AS source, page_id, run_id, country, state, city, captured_at, loaded_at, html FROM search_pages
    UNION ALL
    SELECT 'detail', page_id, run_id, country, state, city, captured_at, loaded_at, html FROM detail_pages
)
SELECT source, page_id, run_id,
    make_timestamp(epoch_us(captured_at))::DATE AS capture_day,
    count(*) AS copies,
    epoch_us(loaded_at) - epoch_us(captured_at) > 3600000000 AS late,
    strlen(html) AS html_bytes,
    CASE WHEN list_bool_or([regexp_full_match(part, '[\s\v\x85\pZ]*')
                            FOR part IN [country, state, city]]) THEN 'no_place'
         WHEN coalesce(html, '') = '' THEN 'no_html'
         ELSE 'stored' END AS verdict
FROM captures
GROUP BY ALL
