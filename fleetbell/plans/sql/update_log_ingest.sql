-- uses: logged_steps
SELECT * FROM logged_steps
