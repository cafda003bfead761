-- uses: matches
SELECT * FROM (
    SELECT store_id, chat_id, message_id,
           lag(message_id) OVER chat AS previous_id, lag(text) OVER chat AS previous_text,
           lead(message_id) OVER chat AS next_id, lead(text) OVER chat AS next_text
    FROM distinct_messages JOIN (SELECT DISTINCT * FROM chat_message_join) USING (store_id, message_id)
    WHERE date_ns IS NOT NULL
    WINDOW chat AS (PARTITION BY store_id, chat_id ORDER BY date_ns, message_id)
) SEMI JOIN matches USING (store_id, message_id)
