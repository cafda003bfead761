-- uses: message_senders, shown_senders, store_rules
SELECT store_id, message_id, chat_id, sender, shown_sender, sent_at,
       strftime(timezone(coalesce(known_zone, 'Asia/Kolkata'), sent_at), '%Y-%m-%d %H:%M:%S') AS local_time
FROM distinct_messages
JOIN message_senders USING (store_id, message_id)
JOIN shown_senders ON sender IS NOT DISTINCT FROM address
LEFT JOIN store_rules USING (store_id)
