-- uses: keyword_hits
SELECT DISTINCT * EXCLUDE (keyword) FROM keyword_hits
