"""Column expressions that parse raw fields into typed values without a shuffle."""
