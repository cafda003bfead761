-- uses: distinct_messages
SELECT store_id, message_id, CAST(json_object('text', coalesce(text, '')) AS VARCHAR) AS payload FROM distinct_messages
