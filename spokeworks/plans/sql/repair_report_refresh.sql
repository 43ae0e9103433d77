SELECT DISTINCT bid, dest AS last_location, (sum(minutes) OVER bike)::BIGINT AS used_time,
    coalesce(sum(minutes) FILTER (is_later) OVER bike, 0)::BIGINT AS added_time
FROM trips_by_delivery WINDOW bike AS (PARTITION BY bid) QUALIFY end_ts = max(end_ts) OVER bike
