-- uses: digests
SELECT run_id, store_id, section, watched, body FROM digests
