-- uses: digests, logged_polls
WITH polls AS (
    SELECT store_id, polled_at, bool_or(status = 'completed') AS completed
    FROM logged_polls WHERE status IN ('completed', 'error') GROUP BY ALL
), later_polls AS (
    SELECT run_id, store_id, started_at AS upgraded_at, polled_at,
           min(polled_at) FILTER (completed) OVER (PARTITION BY run_id) AS recovered_at,
           recovered_at IS NULL OR polled_at < recovered_at AS failed
    FROM digests JOIN polls USING (store_id)
    WHERE watched AND polled_at > started_at
)
SELECT run_id, store_id, upgraded_at, recovered_at, count(*) FILTER (failed) AS failed_polls,
       (epoch_us(recovered_at) - epoch_us(min(polled_at))) // 1000000 AS blind_seconds
FROM later_polls
GROUP BY run_id, store_id, upgraded_at, recovered_at
HAVING min(polled_at) <= upgraded_at + INTERVAL 24 HOURS
