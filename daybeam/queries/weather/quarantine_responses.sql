-- uses: assessed_responses
SELECT gtp, loadtime, status, reason, length(body)::INTEGER AS body_chars,
       EXISTS (
           SELECT 1 FROM assessed_responses AS good
           WHERE good.reason IS NULL AND good.gtp = failed.gtp
             AND good.loadtime::DATE = failed.loadtime::DATE
       ) AS recovered
FROM assessed_responses AS failed
WHERE reason IS NOT NULL
