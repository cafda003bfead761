-- uses: distinct_messages
SELECT store_id, message_id, count(*) AS copies,
       CASE WHEN received_at IS NULL OR sent_at >= TIMESTAMPTZ '2024-01-24 00:00:00+00' THEN 'keep'
            ELSE 'archive' END AS action
FROM ledger LEFT JOIN distinct_messages USING (store_id, message_id)
GROUP BY ALL
