-- uses: changes
SELECT * FROM changes WHERE exit_code = 0
