-- uses: response_hours
SELECT gtp,
       try_strptime(day || ' ' || (entry ->> '$.datetime'), '%Y-%m-%d %H:%M:%S') AS datetime,
       tzoffset,
       datetime - to_microseconds(((tzoffset - 3) * 3600e6)::BIGINT) AS datetime_msc,
       loadtime,
       sunrise,
       sunset,
       try_cast(entry ->> '$.temp' AS DOUBLE) AS temp,
       try_cast(entry ->> '$.dew' AS DOUBLE) AS dew,
       try_cast(entry ->> '$.humidity' AS DOUBLE) AS humidity,
       try_cast(entry ->> '$.precip' AS DOUBLE) AS precip,
       try_cast(entry ->> '$.precipprob' AS DOUBLE) AS precipprob,
       CASE WHEN json_array_length(entry, '$.preciptype') > 0
            THEN array_to_string(entry ->> '$.preciptype[*]', ',') ELSE 'None' END AS preciptype,
       try_cast(entry ->> '$.snow' AS DOUBLE) AS snow,
       try_cast(entry ->> '$.snowdepth' AS DOUBLE) AS snowdepth,
       try_cast(entry ->> '$.windgust' AS DOUBLE) AS windgust,
       try_cast(entry ->> '$.windspeed' AS DOUBLE) AS windspeed,
       try_cast(entry ->> '$.pressure' AS DOUBLE) AS pressure,
       try_cast(entry ->> '$.cloudcover' AS DOUBLE) AS cloudcover,
       try_cast(entry ->> '$.visibility' AS DOUBLE) AS visibility,
       try_cast(entry ->> '$.solarradiation' AS DOUBLE) AS solarradiation,
       try_cast(entry ->> '$.solarenergy' AS DOUBLE) AS solarenergy,
       try_cast(entry ->> '$.uvindex' AS DOUBLE) AS uvindex,
       try_cast(entry ->> '$.severerisk' AS DOUBLE) AS severerisk,
       entry ->> '$.conditions' AS conditions,
       copy_number
FROM response_hours
