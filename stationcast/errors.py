"""Exceptions that a job's caller can handle. Invalid records and requests are treated as data and do not raise."""


class StationcastError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class NotEnoughDataError(StationcastError, ValueError):
    """A dataset or split is too small to fit or evaluate a model."""


class ModelNotFoundError(StationcastError, LookupError):
    """The requested candidate model does not exist, or no model has been promoted."""


class ConfigurationError(StationcastError, ValueError):
    """An argument is invalid, or the Spark session is missing a required setting."""


class TableValidationError(StationcastError, ValueError):
    """A table being imported is missing a column or violates a constraint of the stored tables."""
