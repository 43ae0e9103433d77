SELECT campus, dormitory, count(*) AS residents, count(*) FILTER (addresses > 1) AS conflicts,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS fees, count(*) FILTER (amount IS NULL) AS unpriced
FROM (
    SELECT *, count(DISTINCT [campus, dormitory]) OVER (PARTITION BY sid) AS addresses FROM roster WHERE sid <> ''
    QUALIFY row_number() OVER (PARTITION BY sid ORDER BY file_name, sheet_no, row_no) = 1
) LEFT JOIN valid_amounts ON text = price_standard
GROUP BY campus, dormitory
