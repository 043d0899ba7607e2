-- uses: described_hours
SELECT * EXCLUDE (datetime)
FROM described_hours
WHERE datetime_msc BETWEEN TIMESTAMP '2024-03-31' AND TIMESTAMP '2024-04-02'
