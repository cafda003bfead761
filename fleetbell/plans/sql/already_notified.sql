-- uses: winners
SELECT store_id, message_id, sender, date_ns FROM winners SEMI JOIN ledger USING (store_id, message_id)
