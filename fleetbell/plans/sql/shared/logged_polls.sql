-- uses: file_lines
WITH stamped AS (
    SELECT *, try_strptime(line[2:20], '%Y-%m-%d %H:%M:%S') AS stamp, line[27:] AS message
    FROM file_lines
    WHERE kind = 'poll_log' AND regexp_matches(line, '^\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d IST\] ') AND stamp IS NOT NULL
), assigned AS (
    SELECT *, max(line_no) FILTER (message = 'Script started execution')
                  OVER (PARTITION BY file_id ORDER BY line_no) AS poll
    FROM stamped
)
SELECT file_id, poll AS line_no, store_id,
       timezone('UTC', arg_min(stamp, assigned.line_no) - INTERVAL 330 MINUTES) AS polled_at,
       CASE WHEN bool_or(starts_with(message, 'ERROR: ')) THEN 'error'
            WHEN bool_or(message = 'Script execution completed.') THEN 'completed'
            ELSE 'cut_off' END AS status,
       arg_min(message[8:], assigned.line_no) FILTER (starts_with(message, 'ERROR: ')) AS error,
       arg_min(TRY_CAST('0' || regexp_extract(message, '^Found (\d+)', 1) AS BIGINT), assigned.line_no)
           FILTER (regexp_matches(message, '^(Found \d+ message\(s\)|No new messages)')) AS found,
       count(*) FILTER (starts_with(message, 'Sent notification')) AS sent
FROM assigned
WHERE poll IS NOT NULL
GROUP BY file_id, poll, store_id
