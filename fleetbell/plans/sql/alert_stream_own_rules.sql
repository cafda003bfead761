-- uses: store_rules, message_senders
-- Every poll of every sound store is played out on everything it sees.
WITH polls AS MATERIALIZED (
    SELECT store_id, timezone('UTC', poll) AS poll_at,
           timezone('UTC', poll - CAST(lookback_value || ' ' || unit AS INTERVAL)) AS cutoff,
           lookback_value || ' ' || if(lookback_value = 1, rtrim(lookback_unit, 's'), lookback_unit) AS timeframe
    FROM (SELECT *, unnest(generate_series(TIMESTAMP '2024-01-01 00:30', TIMESTAMP '2024-01-31', INTERVAL 30 MINUTES))
                    AS poll
          FROM store_rules WHERE problem IS NULL)
), own_matches AS MATERIALIZED (
    SELECT store_id, message_id, sender, date_ns, sent_at, received_at
    FROM distinct_messages JOIN store_rules USING (store_id) JOIN message_senders USING (store_id, message_id)
    WHERE is_from_me = 0 AND text != ''
      AND len(list_filter(folded_keywords, lambda keyword: folded LIKE '%' || keyword || '%')) > 0
), wins AS (
    SELECT store_id, poll_at, message_id, date_ns
    FROM polls JOIN own_matches USING (store_id)
    WHERE received_at < poll_at AND sent_at >= cutoff
    QUALIFY row_number() OVER (PARTITION BY store_id, poll_at, sender ORDER BY date_ns DESC, message_id DESC) = 1
), winners AS (
    SELECT *, count(*) AS senders, poll_at = min(poll_at) OVER (PARTITION BY store_id, message_id) AS is_new
    FROM wins GROUP BY store_id, poll_at, message_id, date_ns
)
SELECT store_id, poll_at, CAST(coalesce(sum(senders), 0) AS BIGINT) AS found,
       coalesce(list(message_id ORDER BY date_ns DESC, message_id DESC) FILTER (is_new), []) AS sent_ids,
       coalesce(list(message_id ORDER BY date_ns DESC, message_id DESC) FILTER (NOT is_new), []) AS already_notified_ids,
       if(found > 0, 'Found ' || found || ' message(s) matching keywords in the last ',
          'No new messages containing any of the keywords found in the last ') || timeframe AS summary
FROM polls LEFT JOIN winners USING (store_id, poll_at)
GROUP BY store_id, poll_at, timeframe
