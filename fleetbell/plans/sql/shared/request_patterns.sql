SELECT DISTINCT request_id,
       '%' || trim(unnest(string_split(
           translate(keywords_csv, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ',')),
           ' ' || chr(9) || chr(10) || chr(13)) || '%' AS pattern
FROM search_requests
