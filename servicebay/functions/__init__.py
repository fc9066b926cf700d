"""Column expressions for user-entered text, dates, times and format validation."""
