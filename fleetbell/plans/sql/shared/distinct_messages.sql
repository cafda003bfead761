SELECT DISTINCT *,
       translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
       to_timestamp(date_ns // 1000000000 + 978307200) AS sent_at,
       CAST(timezone('UTC', received_at) AS DATE) AS received_day
FROM messages
