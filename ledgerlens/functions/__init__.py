"""Column expressions shared by operators: text, dates, statistics, similarity."""
