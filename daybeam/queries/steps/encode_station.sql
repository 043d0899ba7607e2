SELECT gtp, try_cast(regexp_extract(digits, '^[0-9]{1,9}$') AS INTEGER) AS station_number
FROM (
    SELECT DISTINCT gtp,
           gtp.replace('GVIE', '1').replace('GKZV', '4').replace('GKZ', '2').replace('GROZ', '3')
               AS digits
    FROM stations
)
