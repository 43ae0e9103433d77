WITH workplaces AS (
    SELECT uid, dest AS workplace FROM trips WHERE dest IS NOT NULL AND hour(end_ts) BETWEEN 6 AND 9 GROUP BY uid, dest
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, dest) = 1
)
SELECT location AS home, workplace, count(DISTINCT uid) AS riders,
    count(end_ts) FILTER (origin = location AND dest = workplace OR origin = workplace AND dest = location) AS direct_trips
FROM homes JOIN workplaces USING (uid) JOIN trips USING (uid) GROUP BY location, workplace
