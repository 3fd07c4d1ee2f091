"""Exceptions that fail a job with a user-facing message."""


class YearbookError(Exception):
    """Base class for all yearbook exceptions."""


class MissingInputError(YearbookError):
    """Raised when an input table or the output of an upstream stage is missing."""


class TooLargeError(YearbookError):
    """Raised when data that must be small, such as a list of column names, exceeds its size limit."""
