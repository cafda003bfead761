-- uses: winners
SELECT store_id, message_id, sender, date_ns FROM winners
