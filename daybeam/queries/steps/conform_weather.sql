-- uses: typed_hours
SELECT * EXCLUDE (copy_number) REPLACE (coalesce(solarenergy, 0) AS solarenergy) FROM typed_hours
