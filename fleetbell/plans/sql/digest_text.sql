-- uses: digests
SELECT run_id, body FROM digests
