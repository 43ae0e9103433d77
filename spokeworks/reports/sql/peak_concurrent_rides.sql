WITH levels AS (
    SELECT instant, step, sum(step) OVER (ORDER BY instant) AS running
    FROM (SELECT unnest([start_time, end_time]) AS instant, unnest([1, -1]) AS step FROM rentals WHERE end_time > start_time)
)
SELECT instant::DATE AS start_day, count(*) AS started, max(running)::BIGINT AS peak,
    first(instant ORDER BY running DESC, instant) AS peak_ts
FROM levels WHERE step = 1 GROUP BY start_day
