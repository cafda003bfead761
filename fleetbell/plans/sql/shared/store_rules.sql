SELECT *,
       list_filter(keywords, lambda keyword: keyword IS NOT NULL) AS listed,
       list_distinct(list_transform(listed, lambda keyword:
           translate(keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))) AS folded_keywords,
       translate(lookback_unit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS unit,
       CASE WHEN coalesce(webhook_url, '') = '' THEN 'no_webhook'
            WHEN coalesce(len(listed), 0) = 0 THEN 'no_keywords'
            WHEN lookback_value IS NULL OR lookback_value < 0 THEN 'bad_value'
            WHEN unit IS NULL OR NOT regexp_full_match(unit, '(second|minute|hour|day|month|year)s?') THEN 'bad_unit'
       END AS problem,
       (SELECT name FROM pg_timezone_names() WHERE name = time_zone) AS known_zone
FROM stores
