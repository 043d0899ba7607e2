-- uses: build_training_set
SELECT gtp, datetime_msc, fact FROM build_training_set
