"""Row-level projections and filters: stateless, so they never shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.functions.sqltext import condition


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Keep rows where the predicate is TRUE; FALSE and NULL rows go."""
    return df.where(condition(predicate))


def positive(df: DataFrame, column: str) -> Column:
    """``column > 0``; numeric columns compare directly (and the filter reaches the Parquet
    scan), text is read as a number so that '0.5' counts as positive and 'abc' as NULL."""
    field = F.col(f"`{column}`")
    if isinstance(df.schema[column].dataType, T.NumericType):
        return field > 0
    return field.try_cast("double") > 0


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove named columns; names the table does not have are ignored."""
    return df.drop(*names)


def drop_incomplete(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Drop a row when any required column is NULL, or NaN for floating columns.

    A required name missing from the table fails the job.
    """
    required = list(required)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required columns not in table: {missing}")
    return df.na.drop(how="any", subset=required)


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.select(*names)


def derive_columns(df: DataFrame, mapping: Mapping[str, Column]) -> DataFrame:
    """Add computed columns in one projection, replacing any column of the same name in
    any letter case in place; other columns keep their values and order."""
    by_lower = {name.lower(): name for name in mapping}
    out: list[Column] = []
    placed: set[str] = set()
    for c in df.columns:
        name = by_lower.get(c.lower())
        if name is None:
            out.append(F.col(f"`{c}`"))
        elif name not in placed:
            out.append(mapping[name].alias(name))
            placed.add(name)
    out.extend(mapping[name].alias(name) for name in mapping if name not in placed)
    return df.select(*out)


def preview(df: DataFrame, n: int = 20, order_by: Iterable[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a distributed top-n, not a full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ]
)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column as stored: position from 1, name, Spark type name, nullability."""
    rows = [
        (i, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)
