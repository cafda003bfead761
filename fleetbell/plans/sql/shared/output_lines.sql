-- uses: steps
SELECT run_id, step, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, unnest(lines) AS line
FROM (SELECT run_id, step, string_split(rtrim(output, chr(10)), chr(10)) AS lines FROM steps)
