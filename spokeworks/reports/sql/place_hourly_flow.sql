SELECT place, hour_ts, count(*) FILTER (gain < 0) AS departures, count(*) FILTER (gain > 0) AS arrivals,
    (sum(sum(gain)) OVER (PARTITION BY place ORDER BY hour_ts))::BIGINT AS surplus
FROM (SELECT origin AS place, date_trunc('hour', start_ts) AS hour_ts, -1 AS gain FROM rides
      UNION ALL SELECT dest, date_trunc('hour', end_ts), 1 FROM rides)
WHERE place <> '' GROUP BY place, hour_ts
