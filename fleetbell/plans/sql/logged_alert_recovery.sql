-- uses: file_lines, distinct_messages
WITH stamped AS (
    SELECT *, CASE WHEN regexp_matches(line, '^\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d IST\] ')
                   THEN try_strptime(line[2:20], '%Y-%m-%d %H:%M:%S') END AS stamp,
           max(line_no) FILTER (stamp IS NOT NULL) OVER (PARTITION BY file_id ORDER BY line_no) AS entry
    FROM file_lines WHERE kind = 'poll_log'
), entries AS (
    SELECT file_id, store_id, entry, timezone('UTC', max(stamp) - INTERVAL 330 MINUTES) AS logged_at,
           string_agg(line, chr(10) ORDER BY line_no)[27:] AS said
    FROM stamped WHERE entry IS NOT NULL
    GROUP BY file_id, store_id, entry HAVING arg_min(line, line_no)[27:] != ''
), alerts AS (
    SELECT DISTINCT store_id, logged_at, said[7:] AS text FROM entries
    QUALIFY starts_with(said, 'Text: ')
        AND starts_with(lead(said) OVER (PARTITION BY file_id ORDER BY entry), 'Sent notification')
), traced AS (
    SELECT a.store_id, logged_at, a.text, count(m.message_id) AS candidates,
           first(m.message_id ORDER BY date_ns DESC, m.message_id DESC) AS message_id
    FROM alerts a LEFT JOIN distinct_messages m ON m.store_id = a.store_id AND m.text = a.text AND is_from_me = 0
        AND date_trunc('second', received_at) <= logged_at AND sent_at >= logged_at - INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT traced.*, CASE WHEN candidates = 0 THEN 'untraced' WHEN known THEN 'known' ELSE 'restored' END AS action
FROM traced LEFT JOIN (SELECT DISTINCT *, true AS known FROM ledger) USING (store_id, message_id)
