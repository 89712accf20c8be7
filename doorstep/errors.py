"""Custom exceptions raised by Doorstep jobs."""


class DoorstepError(Exception):
    """Base class for all Doorstep exceptions."""


class DataQualityError(DoorstepError):
    """Raised when rows fail a blocking data quality check."""


class ColumnMismatchError(DoorstepError):
    """Raised when an input has missing or unexpected columns."""


class UndeclaredSchemaError(DoorstepError, LookupError):
    """Raised when the requested feed has no declared schema."""


class MissingTableError(DoorstepError):
    """Raised when reading a table that has not been written yet."""


class EmptyWriteError(DoorstepError):
    """Raised when a write that must be non-empty produces no rows."""


class ConcurrentWriteError(DoorstepError):
    """Raised when another writer modified the table after this writer opened it."""


class CheckpointMismatchError(DoorstepError):
    """Raised when a checkpoint is behind its table, so it was reset or belongs to another table."""


class LoadInProgressError(DoorstepError):
    """Raised when the ledger shows a load already in progress for the target table."""
