WITH $files
SELECT * FROM files
