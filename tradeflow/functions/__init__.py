"""Column expressions: field splitting, parsing, labels and stable numerics."""
