-- uses: matches, message_senders
SELECT store_id, message_id, chat_id, service, sender,
       strftime(timezone('Asia/Kolkata', sent_at), '%Y-%m-%d %H:%M:%S') AS message_date, text
FROM matches JOIN message_senders USING (store_id, message_id)
WHERE sent_at >= TIMESTAMPTZ '2024-01-30 23:00:00+00'
