"""Column expressions shared by the operators: calendar, hashing, ratios and ordering."""
