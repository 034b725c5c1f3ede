"""Column expressions for timestamps, money, text, and CSV and JSON fields."""
