"""Column expressions shared by the operators: times, numbers and statistics."""
