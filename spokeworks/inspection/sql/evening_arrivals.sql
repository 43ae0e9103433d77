SELECT seq, uid, dest, end_ts FROM evening_trips
