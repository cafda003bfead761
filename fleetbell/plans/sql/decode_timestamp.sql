-- uses: distinct_messages
SELECT store_id, message_id, sent_at FROM distinct_messages
