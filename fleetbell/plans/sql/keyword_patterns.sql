-- uses: request_patterns
SELECT * FROM request_patterns
