WITH keys AS (
    SELECT 'trip_records' AS table_name, bid, uid, start_t, bid IS NULL OR uid IS NULL OR start_t IS NULL AS has_null,
        count(*) AS row_count, count(DISTINCT [origin, dest, end_t]) AS versions
    FROM trip_records GROUP BY bid, uid, start_t
    UNION ALL SELECT 'user_info', NULL, uid, NULL, uid IS NULL, count(*), count(DISTINCT [uname, phone, balance])
    FROM user_info GROUP BY uid
    UNION ALL SELECT 'bikes', bid, NULL, NULL, bid IS NULL, count(*), 1 FROM bikes GROUP BY bid
)
SELECT table_name, bid, uid, start_t, CASE WHEN has_null THEN 'null_key' ELSE 'repeated' END AS problem, row_count, versions
FROM keys WHERE has_null OR row_count > 1
