SELECT * FROM captured
