SELECT table_name, store_id, count(*) AS row_count
FROM (SELECT 'messages' AS table_name, store_id FROM messages
      UNION ALL SELECT 'chat_message_join', store_id FROM chat_message_join
      UNION ALL SELECT 'chats', store_id FROM chats
      UNION ALL SELECT 'handles', store_id FROM handles)
GROUP BY ALL
