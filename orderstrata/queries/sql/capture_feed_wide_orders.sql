SELECT * EXCLUDE (origin, reading, seq) FROM wide_orders WHERE origin = 'feed' AND reading = 'current'
