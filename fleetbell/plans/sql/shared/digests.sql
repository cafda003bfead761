-- uses: section_lines
SELECT run_id, store_id, started_at, section, contains(section, 'php') AS watched,
       concat_ws(chr(10), 'The following packages were updated:', '```', section, '```',
                 CASE WHEN watched THEN 'Renew disk access for php.' END) AS body
FROM (SELECT run_id, string_agg(line, chr(10) ORDER BY line_no) AS section
      FROM section_lines WHERE NOT recovered GROUP BY run_id)
JOIN steps USING (run_id)
WHERE step = 'upgrade'
