-- uses: steps
SELECT run_id, step, store_id,
       CASE WHEN exit_code = 0 THEN 'successful' WHEN exit_code != 0 THEN 'failed' ELSE 'unfinished' END AS outcome,
       CASE WHEN exit_code = 0 THEN step || ' successful'
            ELSE 'Error: ' || step || ' failed with exit code ' || exit_code END AS log_line,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS seconds,
       EXISTS (SELECT 1 FROM steps earlier
               WHERE earlier.run_id = steps.run_id AND earlier.started_at < steps.started_at
                 AND earlier.exit_code != 0) AS after_failure
FROM steps
