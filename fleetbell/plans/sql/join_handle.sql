-- uses: distinct_messages
SELECT store_id, message_id, handle_id, uncanonicalized_id
FROM distinct_messages LEFT JOIN handles USING (store_id, handle_id)
