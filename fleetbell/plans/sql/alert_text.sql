-- uses: due_alerts
SELECT store_id, message_id, body FROM due_alerts
