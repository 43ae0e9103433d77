SELECT uid, location, (balance - CASE WHEN location IS NULL THEN 0 ELSE 3 END)::DECIMAL(18, 2) AS balance
FROM riders LEFT JOIN homes USING (uid)
