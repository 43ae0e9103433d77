SELECT *, count(*) OVER (PARTITION BY uid) AS tied FROM (
    SELECT uid, dest, count(*) AS trips FROM trips WHERE dest IS NOT NULL GROUP BY uid, dest
    QUALIFY rank() OVER (PARTITION BY uid ORDER BY count(*) DESC) = 1
)
