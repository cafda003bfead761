-- uses: store_rules, message_senders
WITH sound_rules AS MATERIALIZED (
    SELECT *, timezone('UTC', TIMESTAMP '2024-01-31' - CAST(lookback_value || ' ' || unit AS INTERVAL)) AS cutoff
    FROM store_rules WHERE problem IS NULL
), own_winners AS (
    SELECT *
    FROM distinct_messages JOIN sound_rules USING (store_id) JOIN message_senders USING (store_id, message_id)
    WHERE is_from_me = 0 AND text != '' AND sent_at >= cutoff
      AND len(list_filter(folded_keywords, lambda keyword: folded LIKE '%' || keyword || '%')) > 0
    QUALIFY row_number() OVER (PARTITION BY store_id, sender ORDER BY date_ns DESC, message_id DESC) = 1
)
SELECT store_id, message_id, sender,
       strftime(timezone(coalesce(known_zone, 'Asia/Kolkata'), sent_at), '%Y-%m-%d %H:%M:%S') AS message_date,
       webhook_url
FROM own_winners ANTI JOIN ledger USING (store_id, message_id)
QUALIFY row_number() OVER (PARTITION BY store_id, message_id ORDER BY sender NULLS FIRST) = 1
