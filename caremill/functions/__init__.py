"""Column expressions for parsing dirty text, dates and multi-value fields."""
