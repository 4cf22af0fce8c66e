SELECT *, true AS was_created FROM string_rows
