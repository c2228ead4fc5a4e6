WITH $stored
SELECT filter_id, pos FROM stored_bits
