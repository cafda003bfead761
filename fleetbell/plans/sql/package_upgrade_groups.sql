-- uses: package_pairs
WITH RECURSIVE ties AS (
    SELECT unnest([package_a, package_b]) AS one, unnest([package_b, package_a]) AS other
    FROM package_pairs
    WHERE shared_runs >= 0.4 * (runs_a + runs_b - shared_runs)
), reached(package, origin) AS (
    SELECT package, package FROM changes
    UNION
    SELECT other, origin FROM reached JOIN ties ON one = package
)
SELECT package, min(origin) AS group_package, count(*) AS group_size FROM reached GROUP BY package
