-- uses: section_lines
SELECT run_id, line_no, line, role FROM section_lines WHERE NOT recovered
