SELECT * FROM index_rows
