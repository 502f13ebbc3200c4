"""Column expressions shared by the operators: text, numbers, JSON, time."""
