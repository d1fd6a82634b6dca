"""Column expressions shared by the operators: times, JSON fields, floats, ids."""
