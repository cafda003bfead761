-- uses: items
SELECT * EXCLUDE (parts) FROM items WHERE package IS NOT NULL
