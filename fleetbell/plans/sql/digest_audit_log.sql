-- uses: output_lines
WITH upgrades AS (
    SELECT run_id, coalesce(bool_and(line = ''), true) AS silent,
           min(line_no) FILTER (regexp_matches(line, '^==> Upgrading [0-9]+ outdated package')) AS first_header
    FROM steps LEFT JOIN output_lines USING (run_id, step)
    WHERE step = 'upgrade'
    GROUP BY run_id
)
SELECT run_id, store_id, run_day,
       CASE WHEN first_header = 1 THEN 'sent' ELSE 'skipped' END AS outcome,
       CASE WHEN silent IS NULL THEN 'no_upgrade_step'
            WHEN silent THEN 'no_output'
            WHEN first_header > 1 THEN 'header_not_first'
            WHEN first_header IS NULL THEN 'no_header' END AS reason
FROM steps LEFT JOIN upgrades USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY started_at, step) = 1
