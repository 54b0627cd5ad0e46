"""Exception types that callers may want to handle separately."""


class SchemaMismatch(ValueError):
    """Raised when a table has missing, extra or incorrectly typed columns."""


class InvalidInput(ValueError):
    """Raised when strict validation finds a bad payload or an invalid reading."""
