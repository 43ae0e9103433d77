WITH judged AS (
    SELECT *, CASE
        WHEN coalesce(bid, '') = '' OR coalesce(uid, '') = '' OR coalesce(start_t, '') = '' THEN 'missing_key'
        WHEN greatest(length(bid), length(uid), length(origin), length(start_t), length(dest), length(end_t)) > 255 THEN 'too_long'
        WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_time'
        WHEN end_ts < start_ts THEN 'reversed'
        WHEN coalesce(origin, '') = '' OR coalesce(dest, '') = '' THEN 'missing_place' END AS fault
    FROM reports
)
SELECT seq, bid, uid, start_t, coalesce(fault, 'repeated') AS reason FROM judged
QUALIFY fault IS NOT NULL OR seq > min(seq) FILTER (fault IS NULL) OVER (PARTITION BY bid, uid, start_t)
