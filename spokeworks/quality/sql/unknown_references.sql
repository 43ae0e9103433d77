WITH ids AS (
    SELECT *, translate(rtrim(ref_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT 'rider' AS kind, uid AS ref_id, delivered_on, false AS registered FROM trip_records
          UNION ALL SELECT 'bike', bid, delivered_on, false FROM trip_records
          UNION ALL SELECT 'rider', uid, NULL, true FROM user_info
          UNION ALL SELECT 'bike', bid, NULL, true FROM bikes)
    WHERE ref_id IS NOT NULL
)
SELECT kind, ref_id, count(*) AS row_count, min(delivered_on) AS first_delivered, max(delivered_on) AS last_delivered, suggestion
FROM (SELECT *, min(ref_id) FILTER (registered) OVER (PARTITION BY kind, folded) AS suggestion FROM ids)
GROUP BY kind, ref_id, suggestion HAVING NOT bool_or(registered)
