"""Exceptions raised by the library."""


class ReshelveError(Exception):
    """Base class for all reshelve exceptions."""


class MissingCollectionError(ReshelveError):
    """A collection was read or written before it was created."""


class SchemaConflictError(ReshelveError):
    """A write or schema change is incompatible with the stored documents."""


class ConcurrentWriteError(ReshelveError):
    """Another writer committed a version while this write was in progress."""


class DuplicateKeyError(ReshelveError):
    """A lookup table or keyed write contains duplicate keys."""


class UnsupportedQueryError(ReshelveError):
    """A JSON search query is malformed or uses an unsupported clause."""


class VerificationError(ReshelveError):
    """The target does not contain the expected data after a write."""


class ClusterError(ReshelveError):
    """A search cluster rejected a request or remained busy for too long."""
