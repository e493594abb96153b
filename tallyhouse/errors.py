"""Exceptions for expected job failures."""


class TallyhouseError(Exception):
    """Base class of every error raised by this library."""


class MissingTableError(TallyhouseError):
    """The requested warehouse, snapshot, rollup or monthly partition does not exist."""


class WriteConflictError(TallyhouseError):
    """The write target contains data that must not be overwritten."""


class IntegrityError(TallyhouseError):
    """Stored data failed an integrity check, so the job aborted before using it."""


class TenantScopeError(TallyhouseError):
    """A caller attempted to read or write outside its tenant scope."""
