WITH linked AS (
    SELECT *, origin = lag(dest) OVER history AND date_diff('second', lag(end_ts) OVER history, start_ts) BETWEEN 0 AND 600 AS goes_on
    FROM rides WINDOW history AS (PARTITION BY uid ORDER BY start_ts, seq)
), journeys AS (
    SELECT first(seq ORDER BY start_ts, seq) AS first_seq, uid, min(start_ts) AS start_ts,
        last(end_ts ORDER BY start_ts, seq) AS end_ts, first(origin ORDER BY start_ts, seq) AS origin,
        last(dest ORDER BY start_ts, seq) AS dest, count(*) AS trips, sum(charge)::BIGINT AS charges
    FROM (SELECT *, count(*) FILTER (goes_on IS NOT true) OVER (PARTITION BY uid ORDER BY start_ts, seq) AS journey FROM linked)
    GROUP BY uid, journey
)
SELECT *, CASE WHEN end_ts - start_ts < INTERVAL 31 MINUTE THEN 1 WHEN end_ts - start_ts < INTERVAL 61 MINUTE THEN 2
    WHEN end_ts - start_ts < INTERVAL 91 MINUTE THEN 3 ELSE 4 END AS single_charge
FROM journeys
