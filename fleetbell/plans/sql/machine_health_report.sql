-- uses: store_rules, logged_polls, logged_steps, steps
WITH logged_upgrades AS (
    SELECT store_id, exit_code,
           timezone(coalesce(known_zone, 'Asia/Kolkata'), try_strptime(started_local, '%Y-%m-%d %H:%M:%S')) AS started_at
    FROM logged_steps JOIN store_rules USING (store_id) ANTI JOIN command_runs USING (store_id)
    WHERE step = 'upgrade' AND started_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, started_at ORDER BY exit_code IS NULL, length(output) DESC, file_id, line_no) = 1
), events AS (
    SELECT DISTINCT store_id, 'poll' AS kind, polled_at AS moment, status = 'completed' AS good
    FROM logged_polls WHERE status != 'cut_off'
    UNION ALL
    SELECT store_id, 'post', sent_at, coalesce(http_status BETWEEN 200 AND 299, false)
    FROM (SELECT DISTINCT * FROM delivery_attempts)
    UNION ALL
    SELECT store_id, 'upgrade', started_at, exit_code = 0 FROM steps WHERE step = 'upgrade'
    UNION ALL
    SELECT store_id, 'upgrade', started_at, exit_code = 0 FROM logged_upgrades
), judged AS (
    SELECT *, max(moment) FILTER (good) OVER (PARTITION BY store_id, kind) AS last_good,
           NOT good AND coalesce(moment > last_good, true) AS unmended
    FROM events
)
SELECT store_id, problem AS rule_problem,
       max(last_good) FILTER (kind = 'poll') AS last_good_poll_at,
       count(*) FILTER (kind = 'poll' AND unmended) AS failed_polls,
       max(last_good) FILTER (kind = 'post') AS last_good_post_at,
       count(*) FILTER (kind = 'post' AND unmended) AS failed_posts,
       max(last_good) FILTER (kind = 'upgrade') AS last_good_upgrade_at,
       count(*) FILTER (kind = 'upgrade' AND unmended) AS failed_upgrades,
       problem IS NOT NULL OR count(*) FILTER (unmended) > 0 AS needs_attention
FROM store_rules LEFT JOIN judged USING (store_id)
GROUP BY store_id, problem
