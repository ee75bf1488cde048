-- Each facility's opening hours as weekdays and minutes.
WITH facilities AS (
    SELECT * FROM facility_records
    QUALIFY row_number() OVER (PARTITION BY name, address ORDER BY saved_at DESC, record_id DESC) = 1
),
pairs AS (
    SELECT record_id, generate_subscripts(hospital_hours, 1) AS pair_no, unnest(hospital_hours) AS pair FROM facilities
),
lines AS (
    SELECT record_id, pair_no,
        coalesce(
            list_position(['mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun'], lower(pair.label)),
            list_position(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'],
                lower(pair.label))
        ) AS weekday,
        replace(regexp_replace(lower(pair.value), '[\s\v\x85\pZ]', '', 'g'), chr(8211), '-') AS written,
        string_split(if(written = 'open24hours', '12am-12am', written), ',') AS parts,
        list_bool_and([
            regexp_full_match(part, '(1[0-2]|0?[1-9])(:[0-5]\d)?[ap]m-(1[0-2]|0?[1-9])(:[0-5]\d)?[ap]m')
            FOR part IN parts
        ]) AS is_open
    FROM pairs
),
spans AS (
    SELECT *, if(is_open, parts, [NULL]) AS wanted, generate_subscripts(wanted, 1) AS span_no, unnest(wanted) AS span
    FROM lines
),
timed AS (
    SELECT *,
        [epoch(strptime(clock, ['%I:%M%p', '%I%p'])::TIME)::INTEGER // 60 FOR clock IN string_split(span, '-')] AS ends
    FROM spans
)
SELECT record_id, pair_no::INTEGER AS pair_no, span_no::INTEGER AS span_no, weekday,
    CASE WHEN is_open THEN 'open' WHEN written = 'closed' THEN 'closed' ELSE 'unparsed' END AS kind,
    ends[1] AS opens,
    ends[2] + if(ends[2] > ends[1], 0, 1440) AS closes
FROM timed
