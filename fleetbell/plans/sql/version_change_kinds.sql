-- uses: changes
WITH counted AS (
    SELECT package, old_version, new_version, count(DISTINCT run_id) AS runs, count(DISTINCT store_id) AS stores
    FROM changes GROUP BY ALL
), compared AS (
    SELECT *,
           CAST(regexp_extract_all(string_split(old_version, ',')[-1], '[0-9]+') AS BIGNUM[]) AS was,
           CAST(regexp_extract_all(new_version, '[0-9]+') AS BIGNUM[]) AS now,
           list_filter(generate_series(1, greatest(len(was), len(now))),
                       lambda i: coalesce(was[i], 0) != coalesce(now[i], 0))[1] AS place
    FROM counted
)
SELECT package, old_version, new_version,
       CASE WHEN place IS NULL THEN 'other'
            WHEN coalesce(now[place], 0) < coalesce(was[place], 0) THEN 'downgrade'
            WHEN place = 1 THEN 'major' WHEN place = 2 THEN 'minor' ELSE 'patch' END AS kind,
       runs, stores
FROM compared
