-- The latest usable phone, mail address and web host of each facility that has any.
WITH cleaned AS (
    SELECT record_id, name, address, (saved_at, record_id) AS recency,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
        CASE WHEN length(digits) = 10 THEN digits
             WHEN length(digits) = 11 AND digits[1] = '1' THEN digits[2:] END AS ten,
        lower(regexp_replace(split_part(email, '?', 1), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS mail,
        nullif(regexp_extract(lower(regexp_replace(website, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')),
            '^https?://(?:www\.)?([^/?#:]*)', 1), '') AS site
    FROM facility_records
)
SELECT arg_max(record_id, recency) AS record_id, name, address,
    arg_max(ten, recency) AS phone_digits,
    arg_max(mail, recency) FILTER (regexp_full_match(mail, '[^@\s\v\x85\pZ]+@[^@\s\v\x85\pZ]+')) AS email,
    arg_max(site, recency) AS host
FROM cleaned
GROUP BY name, address
HAVING coalesce(phone_digits, email, host) IS NOT NULL
