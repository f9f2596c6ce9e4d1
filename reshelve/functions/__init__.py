"""Column expressions and schema utilities for nested documents. None of them cause a shuffle."""
