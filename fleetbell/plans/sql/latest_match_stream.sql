-- uses: match_senders
SELECT store_id, sender, message_id, date_ns, text
FROM match_senders
WHERE date_ns IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, sender ORDER BY date_ns DESC, message_id DESC) = 1
