"""Column expressions made of built-ins. A text argument is a column name or SQL expression."""
