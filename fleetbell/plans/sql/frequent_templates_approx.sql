-- uses: matches
SELECT trim(regexp_replace(regexp_replace(folded, '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS template,
       count(*) AS matches
FROM matches
GROUP BY template
HAVING count(*) * 200 >= (SELECT count(*) FROM matches)
