-- uses: logged_polls
SELECT * FROM logged_polls
