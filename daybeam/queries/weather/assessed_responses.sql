-- Every response with its JSON document, the reason why it is unusable, and which copy it is.
SELECT *,
       try_cast(body AS JSON) AS document,
       CASE WHEN status IS NULL THEN 'no_answer'
            WHEN status <> 200 THEN 'bad_status'
            WHEN json_type(document, '$.tzoffset') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND json_array_length(document, '$.days') > 0 THEN NULL
            ELSE 'bad_body' END AS reason,
       row_number() OVER (PARTITION BY gtp, loadtime, status, body) AS copy_number
FROM weather_responses
