SELECT file_id, store_id, kind, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, unnest(lines) AS line
FROM (SELECT *, string_split(rtrim(file_text, chr(10)), chr(10)) AS lines FROM host_files)
