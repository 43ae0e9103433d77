SELECT d.uid, d.uname, d.phone, (amount - CASE WHEN r.uid IS NULL THEN 0 ELSE 3 END)::DECIMAL(18, 2) AS balance,
    CASE WHEN r.uid IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM delivered_riders d LEFT JOIN valid_amounts ON text = d.balance LEFT JOIN riders r ON r.uid = d.uid
UNION ALL SELECT *, 'kept' FROM riders ANTI JOIN delivered_riders USING (uid)
