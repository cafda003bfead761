-- uses: matches
SELECT store_id, message_id, received_at, date_ns, text FROM matches
