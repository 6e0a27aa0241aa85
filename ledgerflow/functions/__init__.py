"""Column expressions for text, dates, periods, money and field validation."""
