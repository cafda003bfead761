-- uses: output_lines
WITH list_lines AS (
    SELECT *, starts_with(line, '==>') OR starts_with(line, 'You have') AS is_title
    FROM output_lines
    WHERE step = 'update'
    QUALIFY NOT is_title AND starts_with(
        last_value(CASE WHEN is_title THEN line END IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY line_no),
        '==> Outdated')
), outdated AS (
    SELECT DISTINCT run_id, unnest(regexp_extract_all(line, '[^[:space:]]+')) AS package
    FROM list_lines
    WHERE run_id IN (SELECT run_id FROM steps WHERE step = 'upgrade' AND output IS NOT NULL)
), judged AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM output_lines
                          WHERE output_lines.run_id = outdated.run_id AND step = 'upgrade'
                            AND starts_with(line, package || ' ') AND contains(line, '->')) AS left_out
    FROM outdated
)
SELECT store_id, package, count(*) AS runs_outdated, count(*) FILTER (left_out) AS runs_left_out,
       max(started_at) FILTER (left_out) AS last_left_out_at
FROM judged JOIN steps USING (run_id)
WHERE step = 'update'
GROUP BY store_id, package
HAVING runs_left_out > 0
