"""Exceptions for invalid input data, as opposed to invalid arguments or cluster failures."""


class InputError(ValueError):
    """Raised when an input table or file is missing or violates a constraint that a job depends on."""
