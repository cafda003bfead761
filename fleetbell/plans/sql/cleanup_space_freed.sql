-- uses: output_lines
WITH removals AS (
    SELECT run_id, step,
           unnest(regexp_extract(line, '\((?:(\d+(?:,\d{3})*) files?, )?(\d+(?:\.\d+)?)(B|KB|MB|GB)\)$',
                                 ['counted', 'amount', 'unit']))
    FROM output_lines
    WHERE starts_with(line, 'Removing: ')
), measured AS (
    SELECT *, coalesce(TRY_CAST(amount AS DOUBLE) * pow(1024, list_position(['B', 'KB', 'MB', 'GB'], unit) - 1), 0)
                  AS bytes
    FROM removals
)
SELECT store_id, step, count(*) AS removals, count(*) FILTER (unit = '') AS unsized,
       CAST(sum(CASE WHEN unit = '' THEN 0 WHEN counted = '' THEN 1
                     ELSE CAST(replace(counted, ',', '') AS BIGINT) END) AS BIGINT) AS files,
       sum(floor(bytes)) + sum(bytes - floor(bytes)) AS freed_bytes
FROM measured JOIN steps USING (run_id, step)
GROUP BY store_id, step
