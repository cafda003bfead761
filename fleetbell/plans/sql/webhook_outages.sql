WITH posts AS (
    SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS accepted,
           count(*) FILTER (accepted) OVER (PARTITION BY webhook_url ORDER BY sent_at DESC, attempt_id DESC) AS stretch
    FROM (SELECT DISTINCT * FROM delivery_attempts) JOIN stores USING (store_id)
    WHERE webhook_url != ''
)
SELECT first(attempt_id ORDER BY sent_at, attempt_id) AS first_attempt_id,
       webhook_url,
       min(sent_at) AS first_failed_at,
       max(sent_at) FILTER (NOT accepted) AS last_failed_at,
       count(*) FILTER (NOT accepted) AS failures,
       count(DISTINCT (store_id, message_id)) FILTER (NOT accepted) AS alerts,
       max(sent_at) FILTER (accepted) AS recovered_at
FROM posts
GROUP BY webhook_url, stretch
HAVING failures >= 3
