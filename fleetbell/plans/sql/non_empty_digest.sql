-- uses: digests
SELECT run_id, store_id, started_at FROM digests
