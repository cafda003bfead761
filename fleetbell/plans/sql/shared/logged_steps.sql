-- uses: file_lines
WITH assigned AS (
    SELECT *, max(line_no) FILTER (regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d - '))
                  OVER (PARTITION BY file_id ORDER BY line_no) AS entry
    FROM file_lines
    WHERE kind = 'update_log'
), entries AS (
    SELECT file_id, store_id, entry, arg_min(line, line_no) AS head,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (line_no > entry), '') AS output
    FROM assigned
    WHERE entry IS NOT NULL
    GROUP BY file_id, store_id, entry
), closed AS (
    SELECT *,
           CASE WHEN closing[23:] = step || ' successful' THEN 0
                WHEN regexp_replace(closing[23:], ' \d{1,3}$', ' ') = 'Error: ' || step || ' failed with exit code '
                THEN TRY_CAST(regexp_extract(closing, '\d+$') AS INTEGER) END AS exit_code
    FROM (SELECT *, head[32:] AS step, lead(head) OVER (PARTITION BY file_id ORDER BY entry) AS closing FROM entries)
)
SELECT file_id, entry AS line_no, store_id, step, head[:19] AS started_local,
       CASE WHEN exit_code IS NOT NULL THEN closing[:19] END AS ended_local, exit_code, output
FROM closed
WHERE head[23:31] = 'Starting ' AND step != ''
