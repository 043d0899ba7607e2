-- uses: typed_hours
SELECT preciptype, count(*) AS n_hours FROM typed_hours GROUP BY preciptype
