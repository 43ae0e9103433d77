SELECT bid, last_location, used_time FROM repair
