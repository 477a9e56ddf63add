"""Column expressions shared by the operators (dates, text, hashing)."""
