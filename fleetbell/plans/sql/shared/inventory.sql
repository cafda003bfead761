-- uses: applied_changes
SELECT store_id, package, new_version AS version, started_at AS upgraded_at, run_id,
       min(started_at) OVER (PARTITION BY store_id, package) AS first_upgraded_at
FROM applied_changes
QUALIFY row_number() OVER (PARTITION BY store_id, package ORDER BY started_at DESC, run_id DESC, line_no DESC) = 1
