"""The extract and load stages, and the table-to-table operators that jobs build around them."""
