SELECT 'user_info' AS table_name, count(*) AS row_count, count(location) AS filled,
    coalesce(sum(balance - CASE WHEN location IS NULL THEN 0 ELSE 3 END), 0)::DECIMAL(28, 2) AS total
FROM riders LEFT JOIN homes USING (uid)
UNION ALL SELECT 'record', count(*), count(charge), coalesce(sum(charge), 0)::DECIMAL(28, 2) FROM trips
UNION ALL SELECT 'repair', count(*), count(used_time), coalesce(sum(used_time), 0)::DECIMAL(28, 2) FROM repair
