"""Column expressions for data cleaning, CSV parsing, date parts and monetary totals."""
