"""Column expressions: symbols, clock arithmetic, quote prices and trade metrics."""
