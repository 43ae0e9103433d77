SELECT hour(end_ts)::INT AS end_hour, count(*) AS trips FROM trips WHERE end_ts IS NOT NULL GROUP BY ALL
