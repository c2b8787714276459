"""Column expressions: date and price parsing, calendar attributes, name matching."""
