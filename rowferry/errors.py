"""Exceptions that callers may want to handle separately."""


class MissingTableError(LookupError):
    """A required table does not exist. Nothing was written."""


class UnknownDatabaseError(LookupError):
    """No JDBC URL is configured in the environment for a database alias."""


class ConcurrentWriteError(RuntimeError):
    """A concurrent writer modified the table first. Nothing was committed; rerun the job."""


class VerificationError(RuntimeError):
    """The stored rows do not match the expected rows."""
