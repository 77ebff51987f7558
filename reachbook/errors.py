"""Exceptions raised by the library."""


class InputError(ValueError):
    """Raised when an input is invalid. The message names the offending file or column."""
