WITH loose_trips AS (
    SELECT *, lower(rtrim(strip_accents(uid), ' ')) AS rider FROM keyed_reports QUALIFY row_number() OVER (
        PARTITION BY lower(rtrim(strip_accents(bid), ' ')), rider, lower(rtrim(strip_accents(start_t), ' ')) ORDER BY seq
    ) = 1
), loose_homes AS (
    SELECT rider, min(dest) AS location, count(*) AS n FROM loose_trips WHERE dest IS NOT NULL AND hour(end_ts) >= 18
    GROUP BY rider, lower(rtrim(strip_accents(dest), ' '))
    QUALIFY row_number() OVER (PARTITION BY rider ORDER BY n DESC, location) = 1
)
SELECT uid, location, coalesce(n, 0) AS evening_trips
FROM (SELECT lower(rtrim(strip_accents(uid), ' ')) AS rider, arg_min(uid, seq) AS uid FROM user_info WHERE uid IS NOT NULL GROUP BY rider)
LEFT JOIN loose_homes USING (rider)
