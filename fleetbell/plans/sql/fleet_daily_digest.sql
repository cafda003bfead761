-- uses: changes
WITH versions AS (
    SELECT run_day, package, new_version, count(DISTINCT store_id) AS n FROM changes GROUP BY ALL
), sections AS (
    SELECT run_day,
           string_agg(package || ' -> ' || new_version || ' (' || n || ')', chr(10)
                      ORDER BY n DESC, package, new_version) AS section
    FROM versions GROUP BY run_day
), totals AS (
    SELECT run_day, count(DISTINCT store_id) AS stores, count(DISTINCT package) AS packages
    FROM changes GROUP BY run_day
)
SELECT *, contains(section, 'php') AS watched FROM totals JOIN sections USING (run_day)
