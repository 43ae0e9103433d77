SELECT uid, max(n) AS top_trips, sum(n)::BIGINT AS evening_trips
FROM (SELECT uid, count(*) AS n FROM evening_trips GROUP BY uid, dest) GROUP BY uid
