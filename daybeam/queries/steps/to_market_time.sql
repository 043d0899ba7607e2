-- uses: typed_hours
SELECT datetime, tzoffset, count(*) AS n_hours, datetime_msc FROM typed_hours GROUP BY ALL
