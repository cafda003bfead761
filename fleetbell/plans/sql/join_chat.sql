-- uses: message_senders
SELECT store_id, message_id, chat_id, chat_identifier FROM message_senders
