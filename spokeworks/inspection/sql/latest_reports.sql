SELECT seq, uid, bid, dest, end_ts FROM reports r WHERE end_ts = (SELECT max(end_ts) FROM reports WHERE uid = r.uid)
