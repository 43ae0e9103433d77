SELECT uid, dest, count(*) AS trips FROM evening_trips GROUP BY ALL
