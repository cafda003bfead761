-- uses: winners
SELECT store_id, message_id, sender, date_ns FROM winners ANTI JOIN ledger USING (store_id, message_id)
