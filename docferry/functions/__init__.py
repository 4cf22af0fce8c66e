"""Column expressions and row-level projections. All run in the JVM without a shuffle."""
