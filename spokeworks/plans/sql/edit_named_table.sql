WITH counted AS (
    SELECT uid, uname, phone, balance - CASE WHEN trip_rows IS NULL THEN 0 ELSE 3 END AS balance, trip_rows
    FROM riders LEFT JOIN (SELECT uid, count(*) AS trip_rows FROM trip_records GROUP BY uid) USING (uid)
    WHERE length(uid) <= 255 AND length(uname) <= 255 AND length(phone) <= 255
), marked AS (
    SELECT *, coalesce(balance < 0, false) AS overdrawn,
        overdrawn AND count(*) FILTER (balance < 0 OR uid = 'closed') OVER () = 1 AS closed
    FROM counted
)
SELECT CASE WHEN closed THEN 'closed' ELSE uid END AS uid, uname, phone,
    (balance - 3 * overdrawn::INT - 3 * closed::INT)::DECIMAL(18, 2) AS balance, trip_rows,
    CASE WHEN overdrawn THEN 'overdrawn' END AS standing
FROM marked
