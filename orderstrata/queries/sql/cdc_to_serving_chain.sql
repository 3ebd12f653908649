SELECT * EXCLUDE (seq) FROM served_rows
