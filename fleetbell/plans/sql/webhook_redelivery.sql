-- uses: distinct_messages
WITH owed AS (
    SELECT store_id, message_id, count(DISTINCT attempt_id) AS earlier_attempts
    FROM ledger LEFT JOIN delivery_attempts USING (store_id, message_id)
    GROUP BY store_id, message_id
    HAVING count(*) FILTER (http_status BETWEEN 200 AND 299) = 0
)
SELECT store_id, message_id, earlier_attempts,
       CAST(json_object('text', coalesce(text, '')) AS VARCHAR) AS payload,
       CASE WHEN coalesce(webhook_url, '') = '' THEN 0
            WHEN contains(webhook_url, '/revoked/') THEN 3 ELSE 2 END AS tries,
       CASE tries WHEN 0 THEN 'no_webhook' WHEN 3 THEN 'failed' ELSE 'delivered' END AS state
FROM owed JOIN distinct_messages USING (store_id, message_id) LEFT JOIN stores USING (store_id)
