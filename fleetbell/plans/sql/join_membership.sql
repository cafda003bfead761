-- uses: message_senders
SELECT store_id, message_id, chat_id FROM message_senders
