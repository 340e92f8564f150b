"""Column expressions for dates, measures, names, and CSV, JSON and XML text."""
