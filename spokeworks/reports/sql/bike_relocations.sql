SELECT seq, bid, lag(dest) OVER history AS from_place, origin AS to_place, lag(end_ts) OVER history AS left_ts,
    date_diff('second', left_ts, start_ts) AS gap_seconds
FROM rides WINDOW history AS (PARTITION BY bid ORDER BY start_ts, seq)
QUALIFY from_place <> '' AND to_place <> '' AND from_place <> to_place
