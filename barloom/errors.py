"""Exception types that callers can handle individually."""


class MissingColumnsError(ValueError):
    """An input is missing required columns."""


class NoDataError(RuntimeError):
    """A job found no input data and stopped before overwriting its existing datasets."""


class ConvergenceError(RuntimeError):
    """An iterative algorithm reached its iteration limit without converging."""
