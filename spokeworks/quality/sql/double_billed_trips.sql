SELECT seq, bid, uid, start_t, charge, min(seq) OVER (
    PARTITION BY start_ts,
        translate(rtrim(bid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        translate(rtrim(uid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
) AS original_seq
FROM rides QUALIFY seq > original_seq
