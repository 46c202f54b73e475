"""Exception types that callers can catch and handle individually."""


class ShelfcastError(Exception):
    """Base class for this library's errors."""


class SchemaError(ShelfcastError, ValueError):
    """A required input column is missing or has an incompatible type."""


class NotEnoughHistory(ShelfcastError, ValueError):
    """There are too few training rows to fit or validate a model."""


class ModelNotFoundError(ShelfcastError, FileNotFoundError):
    """A job requires a saved model, but no complete model exists at its location."""


class ConcurrentWriteError(ShelfcastError, OSError):
    """Another run committed to the same location first."""
