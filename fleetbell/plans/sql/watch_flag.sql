-- uses: digests
SELECT run_id, watched FROM digests
