SELECT table_name, seq, column_name, CASE WHEN v IS NULL THEN 'null' ELSE 'too_long' END AS problem, length(v)::INT AS char_count
FROM (
    SELECT 'trip_records' AS table_name, seq, column_name, v
    FROM trip_records UNPIVOT INCLUDE NULLS (v FOR column_name IN (bid, uid, origin, start_t, dest, end_t))
    UNION ALL SELECT 'user_info', seq, column_name, v
    FROM user_info UNPIVOT INCLUDE NULLS (v FOR column_name IN (uid, uname, phone, balance))
)
WHERE v IS NULL OR length(v) > 255
