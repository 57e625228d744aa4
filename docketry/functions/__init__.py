"""Column -> Column functions: cleaning, keys, citations, parsing and encoding repair."""
