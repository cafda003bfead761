WITH posted AS (
    SELECT store_id, message_id, count(*) AS posts, count(*) FILTER (http_status BETWEEN 200 AND 299) AS accepted
    FROM (SELECT DISTINCT * FROM delivery_attempts)
    GROUP BY ALL
)
SELECT store_id, message_id, coalesce(posts, 0) AS attempts, coalesce(accepted, 0) AS successes,
       coalesce(listed, false) AS in_ledger,
       CASE WHEN attempts = 0 THEN 'never_posted'
            WHEN successes >= 2 THEN 'doubled'
            WHEN in_ledger AND successes = 0 THEN 'lost'
            WHEN NOT in_ledger AND successes = 1 THEN 'unmarked'
            WHEN NOT in_ledger AND successes = 0 THEN 'pending' END AS finding
FROM posted FULL JOIN (SELECT DISTINCT *, true AS listed FROM ledger) USING (store_id, message_id)
WHERE finding IS NOT NULL
