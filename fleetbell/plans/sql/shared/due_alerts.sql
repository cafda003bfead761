-- uses: winners, shown_senders
SELECT store_id, message_id, sender, service,
       strftime(timezone('Asia/Kolkata', sent_at), '%Y-%m-%d %H:%M:%S') AS message_date,
       shown_sender,
       concat_ws(chr(10) || chr(10), '*Date:* `' || message_date || '`', '*From:* `' || shown_sender || '`',
                 '```' || text || '```') AS body
FROM winners
ANTI JOIN ledger USING (store_id, message_id)
JOIN shown_senders ON sender IS NOT DISTINCT FROM address
QUALIFY row_number() OVER (PARTITION BY store_id, message_id ORDER BY sender NULLS FIRST) = 1
