SELECT DISTINCT *, CAST(timezone('UTC', started_at) AS DATE) AS run_day FROM command_runs
