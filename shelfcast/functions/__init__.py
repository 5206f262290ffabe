"""Column expressions: calendar parts, stock vectors, weighted aggregates and accuracy metrics."""
