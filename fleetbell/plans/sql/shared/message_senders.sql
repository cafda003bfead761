-- uses: distinct_messages
SELECT store_id, message_id, chat_id, chat_identifier, coalesce(uncanonicalized_id, chat_identifier) AS sender
FROM distinct_messages
LEFT JOIN (SELECT DISTINCT * FROM chat_message_join) USING (store_id, message_id)
LEFT JOIN chats USING (store_id, chat_id)
LEFT JOIN handles USING (store_id, handle_id)
