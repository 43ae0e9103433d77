SELECT feed, file_name, line_no, line FROM filled_lines
