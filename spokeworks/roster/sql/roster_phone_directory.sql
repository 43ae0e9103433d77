SELECT file_name, sheet_no, row_no, sid, dormitory, phone, coalesce(phones, 0) AS phone_count
FROM roster LEFT JOIN (
    SELECT f[1] AS dormitory, first(f[2] ORDER BY file_name, line_no) AS phone, count(DISTINCT f[2]) AS phones
    FROM phone_lines WHERE len(f) = 2 AND f[1] <> '' GROUP BY ALL
) USING (dormitory)
