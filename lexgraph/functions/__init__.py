"""Column expressions and patterns shared by the operators."""
