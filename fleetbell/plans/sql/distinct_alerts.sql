-- uses: winners
SELECT store_id, message_id, sender, date_ns FROM winners
QUALIFY row_number() OVER (PARTITION BY store_id, message_id ORDER BY sender NULLS FIRST) = 1
