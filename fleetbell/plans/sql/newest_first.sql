-- uses: matches, message_senders
SELECT store_id, message_id, chat_id, date_ns,
       row_number() OVER (PARTITION BY store_id ORDER BY date_ns DESC, message_id DESC, chat_id) AS result_no
FROM matches JOIN message_senders USING (store_id, message_id)
WHERE sent_at >= TIMESTAMPTZ '2024-01-30 23:00:00+00'
