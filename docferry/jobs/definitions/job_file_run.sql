SELECT * FROM string_rows
