-- uses: matches
SELECT m.store_id, m.message_id, m.received_at, min(a.sent_at) AS delivered_at,
       (epoch_us(delivered_at) - epoch_us(m.received_at)) // 1000000 AS wait_seconds
FROM matches m
LEFT JOIN delivery_attempts a
       ON a.store_id = m.store_id AND a.message_id = m.message_id AND a.http_status BETWEEN 200 AND 299
      AND a.sent_at BETWEEN m.received_at AND m.received_at + INTERVAL 1 HOUR
GROUP BY m.store_id, m.message_id, m.received_at
