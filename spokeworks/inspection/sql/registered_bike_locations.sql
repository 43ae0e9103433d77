SELECT bid, last_location, last_end, used_time FROM repair WHERE bid IN (SELECT bid FROM bikes)
