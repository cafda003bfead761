-- uses: applied_changes
WITH adoptions AS (
    SELECT package, new_version AS version, store_id, min(run_day) AS adoption_day FROM applied_changes GROUP BY ALL
), users AS (
    SELECT package, count(DISTINCT store_id) AS stores FROM applied_changes GROUP BY package
)
SELECT package, version, adoption_day, count(*) AS adopters,
       CAST(sum(count(*)) OVER (PARTITION BY package, version ORDER BY adoption_day) AS BIGINT) AS adopters_so_far,
       adopters_so_far / stores AS fleet_share
FROM adoptions JOIN users USING (package)
GROUP BY package, version, adoption_day, stores
