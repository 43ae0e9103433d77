SELECT origin, dest, count(*) AS trips, count(DISTINCT uid) AS riders, sum(charge)::BIGINT AS revenue,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY origin) AS origin_share
FROM rides WHERE origin <> '' AND dest <> '' GROUP BY origin, dest
