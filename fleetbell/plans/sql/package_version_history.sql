-- uses: applied_changes
WITH openings AS (
    SELECT * FROM applied_changes
    QUALIFY new_version IS DISTINCT FROM
            lag(new_version) OVER (PARTITION BY store_id, package ORDER BY started_at, run_id, line_no)
)
SELECT store_id, package, CAST(row_number() OVER history AS INTEGER) AS period_no, new_version AS version,
       started_at AS valid_from, lead(started_at) OVER history AS valid_to,
       coalesce(lag(new_version) OVER history != old_version, false) AS gap_before
FROM openings
WINDOW history AS (PARTITION BY store_id, package ORDER BY started_at, run_id, line_no)
