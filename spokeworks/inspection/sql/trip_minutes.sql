SELECT seq, start_ts, end_ts, minutes FROM trips
