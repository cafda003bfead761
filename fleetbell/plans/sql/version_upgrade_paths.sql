-- uses: applied_changes
WITH RECURSIVE proven AS (
    SELECT DISTINCT package, old_version, new_version FROM applied_changes
), versions AS (
    SELECT package, old_version AS version FROM proven UNION SELECT package, new_version FROM proven
), targets AS (
    SELECT package, last(new_version ORDER BY started_at, run_id, line_no) AS target_version,
           count(DISTINCT old_version) AS longest_way
    FROM applied_changes GROUP BY package
), ways(package, version, hops, next_version) AS (
    SELECT package, target_version, 0, CAST(NULL AS VARCHAR) FROM targets
    UNION
    SELECT package, old_version, hops + 1, version
    FROM ways JOIN proven USING (package) JOIN targets USING (package)
    WHERE new_version = version AND hops < longest_way
)
SELECT package, version, target_version, hops, next_version
FROM versions JOIN targets USING (package) LEFT JOIN ways USING (package, version)
QUALIFY row_number() OVER (PARTITION BY package, version ORDER BY hops, next_version) = 1
