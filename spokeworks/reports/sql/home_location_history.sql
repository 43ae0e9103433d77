WITH monthly AS (
    SELECT uid, date_trunc('month', end_ts)::DATE AS month_start, dest FROM evening_trips GROUP BY uid, month_start, dest
    QUALIFY row_number() OVER (PARTITION BY uid, month_start ORDER BY count(*) DESC, dest) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY month_start)
        - row_number() OVER (PARTITION BY uid, dest ORDER BY month_start) AS run FROM monthly
)
SELECT uid, dest AS location, min(month_start) AS valid_from,
    lead(min(month_start)) OVER (PARTITION BY uid ORDER BY min(month_start)) AS valid_until, count(*) AS months
FROM runs GROUP BY uid, dest, run
