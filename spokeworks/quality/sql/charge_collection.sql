SELECT delivered_on, CASE WHEN charge IS NULL THEN 'unpriced' WHEN r.uid IS NULL THEN 'unknown_rider'
        WHEN balance IS NULL THEN 'no_balance' ELSE 'collected' END AS outcome,
    count(*) AS trips, count(DISTINCT t.uid) AS riders, sum(charge)::BIGINT AS charges
FROM trips t LEFT JOIN riders r ON r.uid = t.uid GROUP BY ALL
