"""Column expressions shared by the operators: money, dates, names, JSON and XML."""
