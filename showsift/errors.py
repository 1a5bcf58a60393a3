"""Exceptions for job failures that the user can fix."""


class ShowsiftError(Exception):
    """Base class for all errors raised explicitly by this library."""


class SourceError(ShowsiftError):
    """An input is missing or doesn't match its declared schema."""


class IncompleteTableError(ShowsiftError):
    """A table is missing, or the job that writes it didn't finish."""
