"""Column expressions shared by the operators: JSON payload readers, text cleaning and dates."""
