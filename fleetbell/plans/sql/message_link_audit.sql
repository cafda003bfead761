-- uses: message_senders
WITH per_message AS (
    SELECT store_id, message_id, count(chat_id) AS links, count(sender) AS senders FROM message_senders GROUP BY ALL
), message_counts AS (
    SELECT store_id, count(*) AS messages, count(*) FILTER (links = 0) AS unlinked,
           count(*) FILTER (links >= 2) AS multi_chat,
           count(*) FILTER (m.handle_id != 0 AND handles.handle_id IS NULL) AS missing_handle,
           count(*) FILTER (senders = 0) AS no_sender
    FROM distinct_messages m JOIN per_message USING (store_id, message_id) LEFT JOIN handles USING (store_id, handle_id)
    GROUP BY store_id
), link_counts AS (
    SELECT store_id, count(*) FILTER (links IS NULL) AS links_without_message,
           count(*) FILTER (chats.chat_id IS NULL) AS links_without_chat
    FROM (SELECT DISTINCT * FROM chat_message_join)
    LEFT JOIN per_message USING (store_id, message_id)
    LEFT JOIN chats USING (store_id, chat_id)
    GROUP BY store_id
)
SELECT coalesce(COLUMNS(*), 0) FROM (SELECT * FROM message_counts FULL JOIN link_counts USING (store_id))
