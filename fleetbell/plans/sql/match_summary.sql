-- uses: winners
SELECT count(*) AS found, found > 0 AS any_found,
       CASE WHEN any_found THEN 'Found ' || found || ' message(s) matching keywords in the last 1 hour'
            ELSE 'No new messages containing any of the keywords found in the last 1 hour' END AS summary
FROM winners
