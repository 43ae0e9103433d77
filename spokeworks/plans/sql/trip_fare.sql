SELECT bid, uid, origin, start_t, dest, end_t, minutes, charge FROM trips
