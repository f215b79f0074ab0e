"""Exceptions raised for invalid input data."""


class DataCheckError(ValueError):
    """Raised when data fails a validation check that the caller chose to enforce."""
