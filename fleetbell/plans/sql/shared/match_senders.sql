-- uses: matches, message_senders
SELECT DISTINCT matches.*, sender FROM matches JOIN message_senders USING (store_id, message_id)
