-- uses: due_alerts
SELECT store_id, message_id FROM ledger UNION SELECT store_id, message_id FROM due_alerts
