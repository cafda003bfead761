-- uses: changes
SELECT c.run_id, c.line_no, store_id, package, new_version, exit_code,
       count(*) FILTER (later.line = '==> Upgrading ' || package) > 0 AS attempted
FROM changes c
LEFT JOIN output_lines later ON later.run_id = c.run_id AND later.step = 'upgrade' AND later.line_no > c.line_no
GROUP BY ALL
HAVING count(*) FILTER (contains(later.line, '/' || package || '/' || new_version || ': ')) = 0
