-- uses: items
SELECT run_id, line_no, store_id, line, package, old_version, new_version FROM items
