-- uses: build_scoring_set
SELECT gtp, count(*) AS n FROM build_scoring_set GROUP BY gtp
