"""Column expressions for text normalization, format validation, similarity and distances."""
