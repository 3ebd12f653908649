SELECT * EXCLUDE (origin, reading, seq) FROM wide_orders WHERE origin = 'shop' AND reading = 'current'
