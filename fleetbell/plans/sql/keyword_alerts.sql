-- uses: due_alerts
SELECT * FROM due_alerts
