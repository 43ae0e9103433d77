SELECT uid, coalesce(sum(charge), 0)::BIGINT AS charged, (a.money - charged)::DECIMAL(18, 2) AS money
FROM accounts a LEFT JOIN billable USING (uid) GROUP BY uid, a.money
