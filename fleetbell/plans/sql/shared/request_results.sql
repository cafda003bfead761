-- uses: requests, request_patterns, message_senders
SELECT DISTINCT request_id, store_id, message_id, date_ns, sent_at, chat_id, sender, text
FROM requests
JOIN request_patterns USING (request_id)
JOIN distinct_messages USING (store_id)
JOIN message_senders USING (store_id, message_id)
WHERE is_from_me = 0 AND text != '' AND received_at <= asked_at AND sent_at >= cutoff AND folded LIKE pattern
