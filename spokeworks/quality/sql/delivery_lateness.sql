SELECT end_day, count(*) AS trips, count(*) FILTER (days_late > 0) AS late_trips, max(days_late) AS max_lag,
    list(days_late ORDER BY days_late)[(99 * count(*) + 99) // 100] AS p99_lag
FROM (SELECT end_ts::DATE AS end_day, greatest(0, delivered_on - end_day)::INT AS days_late FROM trips WHERE end_ts IS NOT NULL)
GROUP BY end_day
