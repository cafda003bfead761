-- uses: file_lines
WITH named AS (
    SELECT store_id, TRY_CAST(trim(line, ' ' || chr(9) || chr(13)) AS BIGINT) AS message_id, count(*) AS lines
    FROM file_lines
    WHERE kind = 'ledger' AND regexp_full_match(line, '[ \t\r]*[0-9]+[ \t\r]*') AND message_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, message_id, coalesce(listed, false) AS in_table, coalesce(lines, 0) AS file_lines
FROM (SELECT DISTINCT *, true AS listed FROM ledger) FULL JOIN named USING (store_id, message_id)
