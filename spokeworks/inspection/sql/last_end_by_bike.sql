SELECT bid, max(end_ts) AS last_end FROM trips GROUP BY bid
