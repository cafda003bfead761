-- uses: winners
SELECT store_id, message_id, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS poll_at,
       CAST(coalesce(wins, 0) AS INTEGER) AS senders_won,
       CASE WHEN wins IS NULL THEN 'skipped' WHEN notified THEN 'already_notified' ELSE 'sent' END AS outcome
FROM (SELECT DISTINCT store_id, message_id FROM candidates)
LEFT JOIN (SELECT store_id, message_id, count(*) AS wins FROM winners GROUP BY ALL) USING (store_id, message_id)
LEFT JOIN (SELECT DISTINCT *, true AS notified FROM ledger) USING (store_id, message_id)
