SELECT bid, last_location, last_end FROM repair
