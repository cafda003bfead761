-- uses: inventory
WITH releases AS (
    SELECT package, new_version AS version, min(started_at) AS released_at,
           row_number() OVER (PARTITION BY package ORDER BY min(started_at), new_version) AS release_no
    FROM applied_changes GROUP BY package, new_version
)
SELECT store_id, own.package, own.version, arg_max(later.version, later.release_no) AS newest_version,
       CAST(count(*) AS INTEGER) AS releases_behind, min(later.released_at) AS behind_since
FROM inventory
JOIN releases own USING (package, version)
JOIN releases later ON later.package = own.package AND later.release_no > own.release_no
GROUP BY ALL
