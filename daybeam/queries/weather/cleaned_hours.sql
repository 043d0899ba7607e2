-- uses: typed_hours
SELECT gtp, datetime, tzoffset, datetime_msc, loadtime,
       coalesce(COLUMNS(['sunrise', 'sunset']), '0'),
       coalesce(COLUMNS(['temp', 'dew', 'humidity', 'precip', 'precipprob']), 0),
       preciptype,
       coalesce(COLUMNS([
           'snow', 'snowdepth', 'windgust', 'windspeed', 'pressure', 'cloudcover', 'visibility',
           'solarradiation', 'solarenergy', 'uvindex', 'severerisk'
       ]), 0),
       coalesce(conditions, '0') AS conditions,
       copy_number
FROM typed_hours
WHERE datetime_msc >= loadtime::DATE + 1
