"""Storage-safe column names for raw export headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Character rule for header cleaning, applied in this order: space -> "_", "/" -> "_",
# "(" removed, ")" removed, masculine ordinal "º" (U+00BA) -> "_num".
HEADER_REPLACEMENTS = [(" ", "_"), ("/", "_"), ("(", ""), (")", ""), ("º", "_num")]


class ColumnNameCollision(ValueError):
    """Two cleaned names are equal when letter case is ignored."""


def clean_name(name: str) -> str:
    """Clean one header; case, accents, the degree sign and repeated underscores stay."""
    for old, new in HEADER_REPLACEMENTS:
        name = name.replace(old, new)
    return name


def clean_name_column(c: Column | str) -> Column:
    """The same rule as :func:`clean_name`, as a Spark expression over a string column."""
    out = F.col(c) if isinstance(c, str) else c
    for old, new in HEADER_REPLACEMENTS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def check_unique_ignoring_case(names: list[str]) -> None:
    seen: dict[str, str] = {}
    for name in names:
        key = name.lower()
        if key in seen:
            raise ColumnNameCollision(f"cleaned column names collide: {seen[key]!r} and {name!r}")
        seen[key] = name


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by the header rule in one projection; collisions raise."""
    cleaned = [clean_name(n) for n in df.columns]
    check_unique_ignoring_case(cleaned)
    return df.toDF(*cleaned)
