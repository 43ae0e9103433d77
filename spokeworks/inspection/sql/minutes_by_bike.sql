SELECT bid, sum(minutes)::BIGINT AS used_time, sum(charge)::BIGINT AS earned FROM trips GROUP BY bid
