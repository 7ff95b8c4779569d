"""The exception that jobs raise when data fails validation."""


class ValidationError(RuntimeError):
    """A job's input or result failed validation; existing output is left unchanged."""
