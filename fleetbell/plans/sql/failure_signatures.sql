-- uses: steps
SELECT step,
       coalesce(regexp_replace(list_filter(string_split(output, chr(10)), lambda line: starts_with(line, 'Error:'))[1],
                               '[0-9]+', '#', 'g'), '') AS signature,
       count(*) AS failures, count(DISTINCT store_id) AS stores,
       min(started_at) AS first_seen_at, max(started_at) AS last_seen_at,
       last(run_id ORDER BY started_at, run_id) AS latest_run_id
FROM steps
WHERE exit_code != 0
GROUP BY step, signature
