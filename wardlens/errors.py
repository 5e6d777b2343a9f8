"""Exceptions raised for expected job failures."""


class WardlensError(Exception):
    """Base class that lets callers distinguish expected failures from crashes."""


class MissingInputError(WardlensError, FileNotFoundError):
    """A required table, file or saved model does not exist."""


class SchemaError(WardlensError, ValueError):
    """An input is missing a required column or has an invalid header."""


class TargetLeakageError(WardlensError, ValueError):
    """A model's features include a column that leaks the target."""


class DeliveryRejectedError(WardlensError):
    """A strict load found invalid rows that would otherwise be quarantined."""
