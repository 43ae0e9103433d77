SELECT uid, balance AS opening, CASE WHEN location IS NULL THEN 0 ELSE 3 END AS fee, coalesce(due, 0)::BIGINT AS charges,
    (opening - fee - charges)::DECIMAL(18, 2) AS closing
FROM riders LEFT JOIN homes USING (uid) LEFT JOIN (SELECT uid, sum(charge) AS due FROM trips GROUP BY uid) USING (uid)
