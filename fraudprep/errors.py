"""Exceptions for errors that the user can fix."""


class InputError(ValueError):
    """Raised when an input, option or setting is invalid for the job."""


class IncompleteOutputError(InputError):
    """Raised when a saved output is missing or only partially written."""
