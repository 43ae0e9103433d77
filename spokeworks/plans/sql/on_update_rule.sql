WITH steps AS (
    SELECT update_id, uid, issued_at, amount, r.balance AS opening,
        coalesce(last_value(u.uname IGNORE NULLS) OVER history, r.uname) AS uname,
        coalesce(last_value(u.phone IGNORE NULLS) OVER history, r.phone) AS phone,
        count(u.balance) OVER history AS resets, lead(issued_at) OVER history AS valid_until
    FROM rider_updates u JOIN riders r USING (uid) WINDOW history AS (PARTITION BY uid ORDER BY issued_at, update_id)
)
SELECT update_id, uid, issued_at, uname, phone,
    (CASE WHEN resets = 0 THEN opening ELSE first_value(amount) OVER run END - 3 * row_number() OVER run)::DECIMAL(18, 2) AS balance,
    valid_until
FROM steps WINDOW run AS (PARTITION BY uid, resets ORDER BY issued_at, update_id)
