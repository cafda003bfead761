-- uses: digests
SELECT run_id, store_id, host_name, webhook_url, watched,
       concat_ws(' ', '*Machine:*', store_id, host_name) || chr(10) || digests.body AS body,
       CASE WHEN coalesce(webhook_url, '') = '' THEN 0 WHEN contains(webhook_url, '/revoked/') THEN 3 ELSE 2 END AS tries,
       CASE tries WHEN 0 THEN 'no_webhook' WHEN 3 THEN 'failed' ELSE 'delivered' END AS state
FROM digests LEFT JOIN stores USING (store_id)
