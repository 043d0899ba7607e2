-- uses: assessed_responses
WITH days AS (
    SELECT gtp, loadtime, copy_number, (document ->> '$.tzoffset')::DOUBLE AS tzoffset,
           unnest(json_extract(document, '$.days[*]')) AS day_json
    FROM assessed_responses
    WHERE reason IS NULL
)
SELECT gtp, loadtime, copy_number, tzoffset, day_json ->> '$.datetime' AS day,
       day_json ->> '$.sunrise' AS sunrise, day_json ->> '$.sunset' AS sunset,
       unnest(json_extract(day_json, '$.hours[*]')) AS entry
FROM days
