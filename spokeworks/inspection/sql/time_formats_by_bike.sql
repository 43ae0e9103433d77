SELECT bid, count(ts) AS valid, count(*) FILTER (text IS NULL) AS missing, count(*) FILTER (NOT laid_out) AS other_format,
    count(*) FILTER (laid_out AND ts IS NULL) AS impossible, min(ts) AS earliest, max(ts) AS latest
FROM (
    SELECT *, regexp_full_match(text, '[1-9]\d{3}/\d\d?/\d\d?-\d\d?:\d\d?:\d\d?') AS laid_out
    FROM (SELECT bid, unnest([start_t, end_t]) AS text FROM trip_records) LEFT JOIN valid_times USING (text)
)
GROUP BY bid
