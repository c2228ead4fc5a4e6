WITH $stored
SELECT filter_id, m, k, sound,
       if(sound, coalesce(top + 1, 0), NULL) AS bit_length,
       if(sound, coalesce(ones, 0), NULL) AS set_bits,
       if(sound AND m = 0, 0, set_bits / m) AS fill,
       if(sound AND m = 0, 0, pow(fill, k)) AS implied_rate
FROM stored
