-- uses: section_lines
SELECT run_id, line_no, store_id, line, started_at, ended_at, exit_code, run_day,
       regexp_extract(line, '^([^[:space:]]+) (.+) -> ([^[:space:]]+)$', ['name', 'before', 'after']) AS parts,
       nullif(parts['name'], '') AS package,
       nullif(parts['before'], '') AS old_version,
       nullif(parts['after'], '') AS new_version
FROM section_lines JOIN steps USING (run_id)
WHERE step = 'upgrade' AND role = 'item' AND NOT recovered
