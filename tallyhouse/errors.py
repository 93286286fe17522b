"""Exceptions that abort a load before it publishes."""


class SchemaConflictError(Exception):
    """Raised when incoming data is incompatible with the target table's schema."""


class ValidationError(Exception):
    """Raised when a table fails a required check, such as row count parity or key uniqueness."""


class DuplicateKeysError(ValidationError):
    """Keys that must be unique occur more than once."""

    def __init__(self, table: str, key_count: int):
        super().__init__(f"{key_count} keys occur more than once in {table}")
        self.key_count = key_count


class EmptyColumnsError(ValidationError):
    """Raised when expected columns are unpopulated. ``columns`` lists (source, column) pairs."""

    def __init__(self, columns: list[tuple[str, str]]):
        super().__init__(
            ", ".join(f"{source} has no {column}" for source, column in columns)
        )
        self.columns = columns
