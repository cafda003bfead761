-- uses: applied_changes
WITH points AS (
    SELECT run_id, platform, count(*) AS x, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS y
    FROM applied_changes LEFT JOIN stores USING (store_id)
    WHERE ended_at IS NOT NULL
    GROUP BY ALL
), fitted AS (
    SELECT *, CASE WHEN min(x) OVER same < max(x) OVER same THEN regr_slope(y, x) OVER same END AS slope,
           avg(y) OVER same - slope * avg(x) OVER same AS intercept
    FROM points
    WINDOW same AS (PARTITION BY platform)
)
SELECT platform, count(*) AS runs, max(intercept) AS base_seconds, max(slope) AS seconds_per_package,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse_seconds
FROM fitted
GROUP BY platform
