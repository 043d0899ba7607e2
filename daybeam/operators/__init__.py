"""DataFrame-to-DataFrame transformations that neither read nor write tables.

Raw data can be heavily skewed towards one station or meter channel, so raw rows only go through
aggregations that support map-side combining. Window functions are applied afterwards, once each
station has at most one row per hour and partition size is bounded by the time range rather than
the input volume.
"""
