SELECT bid, count(seq) AS trips, coalesce(sum(minutes), 0)::BIGINT AS used_time, count(DISTINCT uid) AS riders,
    max(end_ts) AS last_end, (DATE '2024-05-01' - max(end_ts)::DATE)::INT AS idle_days
FROM (SELECT DISTINCT bid FROM bikes WHERE bid IS NOT NULL)
LEFT JOIN (SELECT * FROM trips WHERE end_ts < TIMESTAMP '2024-05-01') USING (bid) GROUP BY bid
