-- uses: changes
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY package) AS runs FROM (SELECT DISTINCT run_id, package FROM changes)
)
SELECT a.package AS package_a, b.package AS package_b, count(*) AS shared_runs, a.runs AS runs_a, b.runs AS runs_b
FROM members a JOIN members b ON a.run_id = b.run_id AND a.package < b.package
GROUP BY ALL
HAVING shared_runs >= 3
