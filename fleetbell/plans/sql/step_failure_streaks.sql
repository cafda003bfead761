-- uses: steps
SELECT store_id, step,
       first(run_id ORDER BY started_at, run_id) AS first_run_id,
       min(started_at) AS first_failed_at,
       count(*) FILTER (exit_code != 0) AS failures,
       last(exit_code ORDER BY started_at, run_id) FILTER (exit_code != 0) AS last_exit_code,
       max(started_at) FILTER (exit_code = 0) AS recovered_at
FROM (
    SELECT *, count(*) FILTER (exit_code = 0)
                  OVER (PARTITION BY store_id, step ORDER BY started_at DESC, run_id DESC) AS stretch
    FROM steps WHERE exit_code IS NOT NULL
)
GROUP BY store_id, step, stretch
HAVING failures >= 2
