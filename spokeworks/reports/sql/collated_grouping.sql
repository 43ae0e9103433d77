SELECT min(dest) AS dest, count(*) AS row_count, count(DISTINCT dest) AS spellings
FROM trip_records WHERE dest IS NOT NULL GROUP BY lower(rtrim(strip_accents(dest), ' '))
