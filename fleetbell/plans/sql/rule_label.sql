-- uses: store_rules
SELECT store_id,
       lookback_value || ' ' || if(lookback_value = 1, rtrim(lookback_unit, 's'), lookback_unit) AS timeframe_label,
       coalesce(array_to_string(listed, ', '), '') AS keywords_label
FROM store_rules
