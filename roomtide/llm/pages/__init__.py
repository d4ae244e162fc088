"""Main text extraction from raw web pages."""
