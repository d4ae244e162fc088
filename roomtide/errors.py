"""Exceptions raised for invalid or empty job input."""


class InputError(ValueError):
    """Raised when an input is missing or lacks a required column."""


class EmptyRunError(RuntimeError):
    """Raised when a run has no data in scope."""
