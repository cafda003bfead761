-- uses: output_lines
WITH marked AS (
    SELECT run_id, line_no, line,
           CAST(nullif(regexp_extract(line, '^==> Upgrading ([0-9]+) outdated package', 1), '') AS DOUBLE) AS announced,
           CASE WHEN announced IS NOT NULL THEN 'header' WHEN contains(line, '->') THEN 'item' ELSE 'other' END AS role,
           sum(CAST(role = 'item' AS INTEGER)) OVER (PARTITION BY run_id ORDER BY line_no) AS items
    FROM output_lines
    WHERE step = 'upgrade'
), counted AS (
    SELECT *, last_value(announced + items IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY line_no) - items AS awaited
    FROM marked
    QUALIFY awaited IS NOT NULL
)
SELECT run_id, line_no, line, role, min(line_no) OVER (PARTITION BY run_id) > 1 AS recovered
FROM counted
QUALIFY line_no <= coalesce(min(line_no) FILTER (role != 'header' AND awaited <= 0) OVER (PARTITION BY run_id), line_no)
    AND (role = 'header' OR awaited + CAST(role = 'item' AS INTEGER) > 0)
