-- uses: cleaned_hours
SELECT * EXCLUDE (copy_number) FROM cleaned_hours WHERE copy_number = 1
