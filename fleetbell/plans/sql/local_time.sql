-- uses: distinct_messages
SELECT store_id, message_id, strftime(timezone('Asia/Kolkata', sent_at), '%Y-%m-%d %H:%M:%S') AS local_time
FROM distinct_messages
