-- uses: search_results
SELECT * FROM search_results
