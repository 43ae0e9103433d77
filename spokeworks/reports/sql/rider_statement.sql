SELECT seq, uid, end_ts, charge,
    (balance - sum(charge) OVER (PARTITION BY uid ORDER BY end_ts, seq))::DECIMAL(18, 2) AS balance_after,
    coalesce(balance_after < 0 AND balance_after + charge >= 0, false) AS overdraws
FROM rides JOIN riders USING (uid)
