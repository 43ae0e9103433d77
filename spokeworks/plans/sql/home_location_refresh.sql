WITH counts AS (
    SELECT uid, dest, count(*) FILTER (NOT is_later) AS at_first, count(*) AS in_all
    FROM trips_by_delivery WHERE dest IS NOT NULL AND hour(end_ts) >= 18 GROUP BY ALL
), located AS (
    SELECT uid, first(dest ORDER BY at_first DESC, dest) FILTER (at_first > 0) AS first_location,
        first(dest ORDER BY in_all DESC, dest) AS location
    FROM counts GROUP BY uid
)
SELECT uid, first_location, location,
    (balance - 3 * (first_location IS NOT NULL)::INT - 3 * (location IS DISTINCT FROM first_location)::INT)::DECIMAL(18, 2) AS balance
FROM riders LEFT JOIN located USING (uid)
