"""Errors that callers are expected to handle."""


class InputError(Exception):
    """Raised when an input is missing, unreadable or lacks data the job requires."""
