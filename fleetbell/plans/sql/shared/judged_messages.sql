-- uses: distinct_messages
SELECT * FROM distinct_messages JOIN message_labels USING (store_id, message_id)
WHERE is_from_me = 0 AND is_outage IN (0, 1)
