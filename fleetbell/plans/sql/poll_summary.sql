-- uses: winners
SELECT store_id, count(message_id) AS found,
       CASE WHEN found > 0 THEN 'Found ' || found || ' message(s) matching keywords in the last 1 hour'
            ELSE 'No new messages containing any of the keywords found in the last 1 hour' END AS summary
FROM stores LEFT JOIN winners USING (store_id)
GROUP BY store_id
