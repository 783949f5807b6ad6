"""Counts, distinct values and data-quality measures.

Every measure here is one aggregation over the data: partial aggregates are combined on
the map side, so hot keys (one patient holding a large share of rows) collapse before the
shuffle and nothing but the small result reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.functions.sqltext import is_true


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name``, ``n_rows``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column; NULL appears once when present."""
    return df.select(_q(column)).distinct()


def distinct_count(df: DataFrame, column: str, alias: str = "n_distinct") -> DataFrame:
    """Exact number of distinct values, counting NULL as one value when present."""
    return (
        df.select(_q(column).alias("v"))
        .distinct()
        .agg(F.count(F.lit(1)).alias(alias))
    )


def approx_distinct(column: Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct values plus one when NULL occurs (as DOUBLE).

    One pass with no shuffle of the values: each task builds a small sketch and the
    sketches merge, so the cost does not grow with the number of distinct values.
    """
    return (
        F.approx_count_distinct(column, rsd).cast("double")
        + F.coalesce(F.max(F.when(column.isNull(), 1).otherwise(0)), F.lit(0)).cast("double")
    )


def entity_counts(
    df: DataFrame, entity: str, layers: Mapping[str, Column | None]
) -> DataFrame:
    """Rows and distinct entities for several layers that are filters of one table.

    ``layers`` maps a layer name to the predicate that selects its rows from ``df``
    (``None`` for all rows). One scan and one shuffle on the entity, whatever the number
    of layers: rows are first counted per entity and layer (map-side combined), then the
    per-entity counts are summed. NULL entities count as one value.
    """
    names = list(layers)
    per_entity = df.groupBy(_q(entity).alias("entity")).agg(
        *[
            (F.count(F.lit(1)) if cond is None else F.count_if(is_true(cond))).alias(f"n{i}")
            for i, cond in enumerate(layers.values())
        ]
    )
    totals = per_entity.agg(
        *[F.sum(f"n{i}").alias(f"r{i}") for i in range(len(names))],
        *[F.count_if(F.col(f"n{i}") > 0).alias(f"e{i}") for i in range(len(names))],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("layer"),
                F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.col(f"e{i}").cast("bigint").alias("n_entities"),
            )
            for i, name in enumerate(names)
        ]
    )
    return totals.select(F.inline(rows))


def layer_counts(layers: Mapping[str, DataFrame], entity: str) -> DataFrame:
    """Rows and distinct entities (NULL counted once) for separately stored layers."""
    parts = []
    for name, df in layers.items():
        per_entity = df.groupBy(_q(entity).alias("entity")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_entity.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.count(F.lit(1)).cast("bigint").alias("n_entities"),
            ).select(F.lit(name).alias("layer"), "n_rows", "n_entities")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, NaNs (floating columns) and empty strings (text columns).

    All columns are profiled in a single aggregation pass.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_rows")]
    for i, field in enumerate(df.schema.fields):
        c = _q(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"null{i}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"nan{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(c == F.lit("")).alias(f"empty{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"empty{i}"))
    totals = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.col(f"null{i}").cast("bigint").alias("n_null"),
                F.col(f"nan{i}").cast("bigint").alias("n_nan"),
                F.col(f"empty{i}").cast("bigint").alias("n_empty"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
    )
    return totals.select(F.inline(rows))


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values (NULL equal to NULL, NaN equal to NaN, text exact).

    Grouping and joining on the 32-byte digest instead of the row keeps wide rows (long
    report texts) out of the shuffle; equal digests of different rows are not a
    practical concern for SHA-256.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[_q(c) for c in columns])), 256))


def duplicate_rows(df: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """Exact and content-only repeats of whole rows (NULL equals NULL, NaN equals NaN).

    One row: ``n_rows``, ``n_distinct`` (distinct whole rows), ``n_distinct_content``
    (distinct rows ignoring the ``ignore`` columns) and ``n_repeated_groups`` (whole rows
    occurring more than once). Each row is reduced to the digest of its content plus the
    ignored columns (a row index), so only those are shuffled: first grouped as whole
    rows (map-side combined), then the distinct rows regrouped by content.
    """
    content = [c for c in df.columns if c not in set(ignore)]
    keys = df.select(row_digest(content).alias("_content"), *[_q(c) for c in ignore])
    whole = keys.groupBy("_content", *[_q(c) for c in ignore]).agg(F.count(F.lit(1)).alias("_n"))
    by_content = whole.groupBy("_content").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("_n") > 1).alias("_repeated"),
    )
    return by_content.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_content"),
        F.coalesce(F.sum("_repeated"), F.lit(0)).cast("bigint").alias("n_repeated_groups"),
    )


def validate(df: DataFrame, layer: str, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Check every row against SQL rules in one pass.

    A rule fails on a row where its condition is FALSE or NULL. One row per rule:
    ``layer``, ``rule_id``, ``n_failed``, ``passed``; plus rule ``non_empty`` with
    ``n_failed`` 1 when the table has no rows.
    """
    rules = list(rules)
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(~is_true(check)).alias(f"f{i}") for i, (_, check) in enumerate(rules)
    ]
    totals = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(layer).alias("layer"),
            F.lit(rule_id).alias("rule_id"),
            F.col(f"f{i}").cast("bigint").alias("n_failed"),
        )
        for i, (rule_id, _) in enumerate(rules)
    ]
    entries.append(
        F.struct(
            F.lit(layer).alias("layer"),
            F.lit("non_empty").alias("rule_id"),
            F.when(F.col("n_rows") == 0, 1).otherwise(0).cast("bigint").alias("n_failed"),
        )
    )
    return totals.select(F.inline(F.array(*entries))).withColumn(
        "passed", F.col("n_failed") == 0
    )


@dataclass(frozen=True)
class NoValueTwice:
    """Rule: no two rows have the same value (an expression over the row); null breaks nothing."""

    rule_id: str
    value: str

    def n_failed(self, df: DataFrame) -> DataFrame:
        """Rows whose value another row has too, the first one included."""
        counts = df.groupBy(F.expr(self.value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return counts.agg(F.sum(F.when(F.col("value").isNotNull() & (F.col("n") > 1), F.col("n"))).alias("n_failed"))


@dataclass(frozen=True)
class OccursIn:
    """Rule: every value of ``column`` occurs in a column of another table; null breaks nothing."""

    rule_id: str
    column: str
    table: DataFrame
    table_column: str

    def n_failed(self, df: DataFrame) -> DataFrame:
        """Rows whose value is missing there. They are counted per value before the join, so a
        value that most rows have is one row in it."""
        counts = df.where(_q(self.column).isNotNull()).groupBy(_q(self.column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        known = self.table.select(_q(self.table_column).alias("value"))
        return counts.join(known, "value", "left_anti").agg(F.sum("n").alias("n_failed"))


def validate_across_rows(df: DataFrame, layer: str, rules: Iterable[NoValueTwice | OccursIn]) -> DataFrame:
    """Check a layer against rules that span rows or tables; the result is shaped like that of
    ``validate``: ``layer``, ``rule_id``, ``n_failed``, ``passed``. An empty layer passes."""
    checked = [rule.n_failed(df).select(F.lit(layer).alias("layer"), F.lit(rule.rule_id).alias("rule_id"), F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed")) for rule in rules]
    return reduce(DataFrame.unionByName, checked).withColumn("passed", F.col("n_failed") == 0)


def observed(observation: Observation) -> dict[str, int] | None:
    """The counts that an observation took, or None if Spark found the plan empty beforehand and
    ran no task that could count."""
    try:
        return {name: int(n) for name, n in observation.get.items()}
    except Py4JJavaError:
        return None
