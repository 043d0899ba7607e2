-- uses: filter_generation_readings, meter_channel_map
SELECT * FROM filter_generation_readings
WHERE id_pp IN (SELECT id_pp FROM meter_channel_map WHERE verdict = 'used')
