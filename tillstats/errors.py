"""Custom exceptions raised by the jobs."""


class InsufficientDataError(ValueError):
    """Raised when the input lacks the rows or groups that a job requires."""
