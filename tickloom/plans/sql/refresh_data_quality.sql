-- uses: data_quality
SELECT * EXCLUDE (calculated_at) FROM data_quality
