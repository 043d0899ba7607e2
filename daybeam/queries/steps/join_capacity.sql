-- uses: build_scoring_set
SELECT gtp, datetime_msc, def_power FROM build_scoring_set
