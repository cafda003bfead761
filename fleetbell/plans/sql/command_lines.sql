-- uses: output_lines
SELECT * FROM output_lines
