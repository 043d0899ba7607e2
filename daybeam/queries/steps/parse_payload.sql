-- uses: assessed_responses
SELECT gtp, loadtime,
       CASE WHEN json_type(document, '$.tzoffset') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(document ->> '$.tzoffset' AS DOUBLE) END AS tzoffset,
       CASE WHEN json_type(document, '$.days') = 'ARRAY'
            THEN json_array_length(document, '$.days')::INTEGER END AS n_days
FROM assessed_responses
