"""Exceptions that callers are expected to handle."""


class DataError(Exception):
    """A job failed because of invalid data, so retrying will not help."""


class TableNotFoundError(Exception):
    """Nothing has been published at a table's location."""


class StaleRunError(Exception):
    """A run cannot be resumed because another run has overwritten one of its output tables."""
