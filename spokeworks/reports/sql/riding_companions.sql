SELECT a.uid AS uid_a, b.uid AS uid_b, count(*) AS matches,
    min(least(a.start_ts, b.start_ts)) AS first_ts, max(greatest(a.start_ts, b.start_ts)) AS last_ts
FROM trips a JOIN trips b USING (origin, dest)
WHERE origin <> '' AND dest <> '' AND a.uid < b.uid AND abs(date_diff('second', a.start_ts, b.start_ts)) <= 120
GROUP BY a.uid, b.uid HAVING count(*) >= 3
