"""Column expressions for data cleaning, numeric parsing, distances and Student's t."""
