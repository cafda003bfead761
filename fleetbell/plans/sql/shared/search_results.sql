-- uses: message_senders
SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY date_ns DESC, message_id DESC, chat_id) AS result_no,
       message_id, chat_id, sender,
       strftime(timezone('Asia/Kolkata', sent_at), '%Y-%m-%d %H:%M:%S') AS message_date,
       text
FROM distinct_messages JOIN message_senders USING (store_id, message_id)
WHERE is_from_me = 0
  AND sent_at >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
  AND (folded LIKE '%interrupted%' OR folded LIKE '%water_supply%' OR folded LIKE '%power%cut%')
