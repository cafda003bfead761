SELECT *,
       trim(lookback_text, ' ' || chr(9) || chr(10) || chr(13)) AS trimmed_lookback,
       translate(trimmed_lookback, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS typed,
       keywords_csv IS NOT NULL
           AND regexp_full_match(coalesce(typed, ''), '\d{1,5} (second|minute|hour|day|month|year)s?') AS accepted,
       timezone('UTC', date_trunc('second', timezone('UTC', asked_at))
                       - CAST(CASE WHEN accepted THEN typed END AS INTERVAL)) AS cutoff
FROM search_requests
