"""Column expressions, size-checked joins, exact order statistics and range sums shared by the operators."""
