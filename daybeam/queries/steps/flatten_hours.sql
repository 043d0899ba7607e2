-- uses: response_hours
SELECT gtp, loadtime, tzoffset, day, entry ->> '$.datetime' AS time, sunrise, sunset,
       entry ->> '$.conditions' AS conditions
FROM response_hours
