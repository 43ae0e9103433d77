SELECT seq, bid, lead(origin) OVER history AS inferred_dest,
    date_diff('second', CASE WHEN end_ts >= start_ts THEN end_ts END, lead(start_ts) OVER history) AS idle_seconds
FROM trips WHERE start_ts IS NOT NULL WINDOW history AS (PARTITION BY bid ORDER BY start_ts, seq)
QUALIFY coalesce(dest, '') = '' AND inferred_dest <> '' AND coalesce(idle_seconds, 0) >= 0
