-- uses: described_hours
SELECT gtp, datetime_msc, hour, month FROM described_hours
