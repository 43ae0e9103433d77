SELECT file_name, sheet_no, row_no, coalesce(string_agg(cell || ' ', '' ORDER BY col_no) FILTER (cell <> ''), '') AS line
FROM roster_cells GROUP BY ALL
