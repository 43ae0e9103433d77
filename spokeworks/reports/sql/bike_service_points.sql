WITH RECURSIVE wear AS (
    SELECT bid, seq, end_ts, dest, row_number() OVER history AS n, (sum(minutes) OVER history)::BIGINT AS total
    FROM rides WINDOW history AS (PARTITION BY bid ORDER BY end_ts, seq)
), services AS (
    SELECT DISTINCT bid, 0::BIGINT AS service_no, 0::BIGINT AS n, 0::BIGINT AS total, 0::BIGINT AS used, 0::BIGINT AS ridden FROM wear
    UNION ALL
    SELECT s.bid, s.service_no + 1, min(w.n), min(w.total), min(w.total - s.total), min(w.n - s.n)
    FROM services s JOIN wear w ON w.bid = s.bid AND w.total >= s.total + 600 GROUP BY s.bid, s.service_no
)
SELECT bid, service_no, seq, end_ts AS due_ts, dest, used AS minutes, ridden AS trips FROM services JOIN wear USING (bid, n)
