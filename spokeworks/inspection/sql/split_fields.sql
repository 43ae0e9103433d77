SELECT feed, file_name, line_no, CASE WHEN plain = '' THEN [] ELSE string_split(plain, ';') END AS fields,
    len(fields)::INT AS field_count
FROM (SELECT *, rtrim(regexp_replace(line, '[ \t]*[;,][ \t]*', ';', 'g'), ';') AS plain FROM filled_lines)
