WITH reread AS (
    SELECT seq, bid, uid, list_transform([start_t, end_t], lambda t: CASE
        WHEN regexp_full_match(t, ' *[1-9]\d{3}[-./]\d\d?[-./]\d\d?[- T]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d *')
        THEN try_strptime(regexp_replace(trim(t), '\D', ' ', 'g'), '%Y %m %d %H %M %S') END) AS times
    FROM trips WHERE start_ts IS NULL OR end_ts IS NULL
)
SELECT seq, bid, uid, times[1] AS start_ts, times[2] AS end_ts, date_diff('second', start_ts, end_ts) // 60 AS minutes,
    CASE WHEN minutes <= 30 THEN 1 WHEN minutes <= 60 THEN 2 WHEN minutes <= 90 THEN 3 ELSE 4 END AS charge
FROM reread WHERE times[2] >= times[1]
