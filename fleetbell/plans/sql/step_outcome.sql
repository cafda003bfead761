-- uses: steps
SELECT run_id, step,
       CASE WHEN exit_code = 0 THEN 'successful' WHEN exit_code != 0 THEN 'failed' ELSE 'unfinished' END AS outcome,
       CASE WHEN exit_code = 0 THEN step || ' successful'
            ELSE 'Error: ' || step || ' failed with exit code ' || exit_code END AS log_line
FROM steps
