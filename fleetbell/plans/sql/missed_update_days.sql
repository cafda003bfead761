-- uses: store_rules
WITH ran AS (
    SELECT DISTINCT store_id, CAST(timezone(coalesce(known_zone, 'Asia/Kolkata'), started_at) AS DATE) AS local_day
    FROM command_runs LEFT JOIN store_rules USING (store_id)
), missed AS (
    SELECT store_id,
           CAST(unnest(generate_series(min(local_day), DATE '2024-01-30', INTERVAL 1 DAY)) AS DATE) AS local_day
    FROM ran GROUP BY store_id
    EXCEPT
    SELECT * FROM ran
)
SELECT store_id, min(local_day) AS first_day, max(local_day) AS last_day, CAST(count(*) AS INTEGER) AS missed_days,
       last_day = DATE '2024-01-30' AS ongoing
FROM (SELECT *, local_day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY local_day) AS INTEGER) AS stretch
      FROM missed)
GROUP BY store_id, stretch
