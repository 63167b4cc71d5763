SELECT * FROM sample_rows WHERE snapshot = (SELECT max(snapshot) FROM sample_rows)
