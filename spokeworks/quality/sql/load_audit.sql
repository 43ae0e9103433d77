SELECT feed, file_name, count(*) AS line_count, count(*) FILTER (wins IS NULL) AS empty_lines,
    count(*) FILTER (wins) AS loaded, count(*) FILTER (NOT wins) AS skipped,
    count(*) FILTER (len(pieces) < width) AS short_lines, count(*) FILTER (len(pieces) > width) AS long_lines,
    count(*) FILTER (list_max(list_transform(pieces[:width], lambda piece: length(piece))) > 255) AS cut_lines
FROM all_lines LEFT JOIN bound_lines USING (feed, file_name, line_no)
WHERE feed IN ('user', 'record', 'bike') GROUP BY feed, file_name
