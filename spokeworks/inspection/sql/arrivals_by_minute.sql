SELECT minute(end_ts)::INT AS end_minute, count(*) AS trips FROM trips WHERE end_ts IS NOT NULL GROUP BY ALL
