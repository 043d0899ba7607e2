"""Models that predict output from weather: a pooled boosted ensemble, its tuning, and per-station fits."""
