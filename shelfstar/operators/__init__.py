"""DataFrame operators: gap-free numbering, dimension loading, key lookups and report building blocks."""
