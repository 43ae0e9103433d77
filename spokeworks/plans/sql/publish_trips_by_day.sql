SELECT start_ts::DATE AS start_day, count(*) AS trips, count(*) FILTER (is_later) AS added_trips,
    coalesce(sum(minutes), 0)::BIGINT AS minutes, coalesce(sum(charge), 0)::BIGINT AS charges
FROM trips_by_delivery GROUP BY ALL
