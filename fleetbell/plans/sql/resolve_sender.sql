-- uses: message_senders
SELECT store_id, message_id, chat_id, sender FROM message_senders
