SELECT seq, bid, uid, start_ts, busy_until, date_diff('second', start_ts, least(end_ts, busy_until)) AS overlap_seconds
FROM (
    SELECT *, max(end_ts) OVER (
        PARTITION BY bid ORDER BY start_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS busy_until FROM rides
)
WHERE start_ts < busy_until
