-- The history, with each row's rank among the vintages of its station-hour; 1 is the newest.
SELECT *, row_number() OVER (
    PARTITION BY gtp, datetime_msc
    ORDER BY loadtime DESC, datetime DESC, tzoffset DESC, sunrise DESC NULLS LAST,
             sunset DESC NULLS LAST, temp DESC NULLS LAST, dew DESC NULLS LAST,
             humidity DESC NULLS LAST, precip DESC NULLS LAST, precipprob DESC NULLS LAST,
             preciptype DESC NULLS LAST, snow DESC NULLS LAST, snowdepth DESC NULLS LAST,
             windgust DESC NULLS LAST, windspeed DESC NULLS LAST, pressure DESC NULLS LAST,
             cloudcover DESC NULLS LAST, visibility DESC NULLS LAST,
             solarradiation DESC NULLS LAST, solarenergy DESC NULLS LAST, uvindex DESC NULLS LAST,
             severerisk DESC NULLS LAST, conditions DESC NULLS LAST
) AS age
FROM weather_history
