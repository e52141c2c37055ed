"""Column expressions shared by the operators: dates, text and usage measures."""
