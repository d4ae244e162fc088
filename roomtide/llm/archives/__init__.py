"""Web archives with random access."""
