SELECT gtp, replace(lat, ',', '.') AS lat, replace(lng, ',', '.') AS lng FROM stations
