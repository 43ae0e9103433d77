SELECT seq, start_ts, end_ts, hour(end_ts)::INT AS end_hour, minute(end_ts)::INT AS end_minute,
    coalesce(hour(end_ts) >= 18, false) AS evening
FROM reports
