"""Shared utilities for corpus operators: array-backed texts, packed shuffles and connected components."""
