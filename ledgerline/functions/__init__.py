"""Column expressions with logic of their own (dates, names, hours, numbers, URLs)."""
