-- uses: assessed_responses
SELECT gtp, loadtime, status, coalesce(reason, 'usable') AS route FROM assessed_responses
