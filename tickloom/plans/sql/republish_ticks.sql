-- uses: complete_ticks as wire_ticks, encoded_ticks
SELECT id, key, value FROM encoded_ticks
