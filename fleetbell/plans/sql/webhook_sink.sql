-- uses: due_alerts
SELECT store_id, message_id, 1 AS try_no, 200 AS http_status FROM due_alerts
