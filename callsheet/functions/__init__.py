"""SQL expression builders and DataFrame helpers."""
