-- uses: steps
SELECT run_id,
       CAST(count(*) AS INTEGER) AS steps_seen,
       CAST(count(*) FILTER (exit_code != 0) AS INTEGER) AS failed_steps,
       CASE WHEN failed_steps > 0 THEN 'failed' WHEN count(exit_code) = 3 THEN 'ok' ELSE 'incomplete' END AS status,
       min(started_at) AS started_at,
       max(ended_at) AS ended_at
FROM steps
WHERE step IN ('update', 'upgrade', 'cleanup')
GROUP BY run_id
