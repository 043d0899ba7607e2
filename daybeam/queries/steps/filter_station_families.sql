SELECT gtp, lat, lng FROM stations WHERE regexp_matches(gtp, 'GVIE|GKZ0|GROZ')
