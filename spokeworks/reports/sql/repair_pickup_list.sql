SELECT place AS last_location, (row_number() OVER (PARTITION BY place ORDER BY used DESC, bid))::INT AS pickup_no,
    bid, used AS used_time, count(*) OVER (PARTITION BY place) AS bikes_there
FROM (SELECT bid, min(last_location) AS place, coalesce(max(used_time), 0) AS used FROM repair WHERE last_location <> '' GROUP BY bid)
QUALIFY pickup_no <= 3
