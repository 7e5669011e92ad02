"""Custom exceptions raised by this library."""


class InputError(ValueError):
    """The input is invalid for the requested step: a table, column, split or class is missing."""


class ConvergenceError(RuntimeError):
    """An iterative fit reached its iteration limit without converging."""


class SettingsError(ValueError):
    """A parameter or session setting has a value that the step does not support."""
