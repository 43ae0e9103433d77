SELECT midnight::DATE AS stock_day, dest AS place, count(*) AS bikes,
    count(*) FILTER (end_ts < midnight - INTERVAL 168 HOUR) AS stale_bikes
FROM (SELECT *, lead(start_ts, 1, TIMESTAMP 'infinity') OVER (PARTITION BY bid ORDER BY start_ts, seq) AS next_start FROM rides)
JOIN generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2024-05-01', INTERVAL 1 DAY) calendar(midnight)
    ON midnight >= end_ts AND midnight < next_start
WHERE dest <> '' GROUP BY midnight, dest
