SELECT r.uid, r.uname, r.phone, (CASE WHEN u.uid IS NULL THEN r.balance ELSE amount - 3 END)::DECIMAL(18, 2) AS balance,
    u.uid IS NOT NULL AS matched
FROM riders r LEFT JOIN (
    SELECT * FROM rider_updates WHERE balance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY issued_at DESC, update_id DESC) = 1
) u ON u.uid = r.uid
