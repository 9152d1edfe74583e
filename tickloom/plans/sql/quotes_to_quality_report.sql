-- uses: delivered_quotes as stored_ticks, data_quality
SELECT * FROM data_quality
