"""Column expressions: the store's rules for text, names, labels, lists and typed values."""
