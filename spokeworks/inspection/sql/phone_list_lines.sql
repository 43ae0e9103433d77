SELECT file_name, line_no, line FROM phone_lines
