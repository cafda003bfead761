-- uses: digests
SELECT run_id, section FROM digests
