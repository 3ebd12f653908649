SELECT * EXCLUDE (origin, reading, seq) FROM wide_orders WHERE origin = 'topic' AND reading = 'replayed'
