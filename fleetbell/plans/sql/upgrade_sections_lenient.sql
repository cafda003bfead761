-- uses: section_lines
SELECT * FROM section_lines
