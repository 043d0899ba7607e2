SELECT gtp, lat, lng FROM stations
