SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (v = ''), 0)::BIGINT AS empty_count, count(v) AS distinct_count, max(length(v))::INT AS max_chars,
    first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM (SELECT unnest(['bid', 'uid', 'origin', 'start_t', 'dest', 'end_t']) AS column_name) LEFT JOIN (
    SELECT column_name, v, count(*) AS n
    FROM trip_records UNPIVOT INCLUDE NULLS (v FOR column_name IN (bid, uid, origin, start_t, dest, end_t)) GROUP BY ALL
) USING (column_name)
GROUP BY column_name
