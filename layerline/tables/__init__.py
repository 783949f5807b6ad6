"""Versioned tables over plain Parquet."""

from layerline.tables.versioned import (
    Commit,
    ConcurrentCommit,
    SchemaChangeError,
    TableNotFound,
    VersionNotFound,
    VersionedTable,
)

__all__ = [
    "Commit",
    "ConcurrentCommit",
    "SchemaChangeError",
    "TableNotFound",
    "VersionNotFound",
    "VersionedTable",
]
