SELECT seq, uid, end_t, end_ts, minutes, charge FROM reports WHERE delivered_on >= DATE '2024-04-01'
UNION ALL SELECT seq, uid, end_t, NULL, NULL, NULL FROM reports WHERE delivered_on < DATE '2024-04-01'
