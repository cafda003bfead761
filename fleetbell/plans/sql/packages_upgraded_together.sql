-- uses: package_pairs
SELECT *, shared_runs * (SELECT count(DISTINCT run_id) FROM changes) / (runs_a * runs_b) AS lift FROM package_pairs
