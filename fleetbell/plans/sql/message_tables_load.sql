SELECT CASE WHEN date_ns IS NULL OR date_ns <= 0 THEN 'no_date'
            WHEN sent_at > received_at + INTERVAL 24 HOURS THEN 'future_date'
            WHEN is_from_me IS NULL OR is_from_me NOT IN (0, 1) THEN 'bad_flag'
            ELSE 'loaded' END AS status,
       CASE WHEN date_ns > 0 THEN CAST(timezone('UTC', sent_at) AS DATE) END AS message_day,
       count(DISTINCT (store_id, message_id)) AS messages,
       count(DISTINCT store_id) AS stores,
       count(*) - count(DISTINCT (store_id, message_id)) AS repeats_dropped
FROM (SELECT *, to_timestamp(date_ns // 1000000000 + 978307200) AS sent_at FROM messages)
GROUP BY status, message_day
