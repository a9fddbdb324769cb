"""Column expressions for parsing IDs, names, numbers, dates and CSV fields from strings."""
