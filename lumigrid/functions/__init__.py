"""Column expressions shared by the operators: colour maths, rounding and text."""
