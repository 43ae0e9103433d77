WITH offered AS (
    SELECT bid, uid, start_t, delivered_on >= DATE '2024-04-01' AS is_later,
        coalesce(length(bid) <= 255 AND length(uid) <= 255 AND length(origin) <= 255
            AND length(start_t) <= 255 AND length(dest) <= 255 AND length(end_t) <= 255, false) AS sound
    FROM trip_records
), per_key AS (
    SELECT bool_or(sound AND NOT is_later) AS held, count(*) FILTER (is_later) AS n, bool_or(sound AND is_later) AS usable
    FROM offered GROUP BY bid, uid, start_t
), totals AS (
    SELECT count(*) FILTER (held) AS at_start, coalesce(sum(n), 0)::BIGINT AS delivered,
        coalesce(sum(n) FILTER (held OR n > 1 OR NOT usable), 0)::BIGINT AS bad, count(*) FILTER (usable AND NOT held) AS fresh
    FROM per_key
)
SELECT 1 AS attempt, delivered AS batch_rows, bad AS bad_rows, bad = 0 AS accepted,
    at_start + CASE WHEN bad = 0 THEN delivered ELSE 0 END AS table_rows FROM totals
UNION ALL SELECT 2, CASE WHEN bad = 0 THEN 0 ELSE fresh END, 0, true, at_start + fresh FROM totals
UNION ALL SELECT 3, CASE WHEN bad = 0 THEN 0 ELSE fresh END AS again, again, again = 0, at_start + fresh FROM totals
