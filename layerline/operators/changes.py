"""Row changes expressed as DataFrame plans: update, delete and merge (upsert).

These operators know nothing about storage; ``layerline.tables.versioned`` commits their
results as new table versions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.functions.sqltext import is_true


# Column that marks what a change does to each row, and its values; null where it does nothing.
CHANGE = "__change"
UPDATED, DELETED, INSERTED = "updated", "deleted", "inserted"


class MergeConflict(ValueError):
    """Several source rows would change the same target row."""


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _value(expr: str | Column) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


def update_rows(
    df: DataFrame, where: str | Column, assignments: Mapping[str, str | Column]
) -> DataFrame:
    """Assign columns on rows where ``where`` is TRUE, all at once from the old row.

    One projection: every assignment reads the values before the update, and each new
    value is cast to its column's type. Rows whose condition is FALSE or NULL keep all
    values.
    """
    hit = is_true(where)
    types = {f.name.lower(): f for f in df.schema.fields}
    for name in assignments:
        if name.lower() not in types:
            raise ValueError(f"cannot assign unknown column {name!r}")
    new_values = {name.lower(): _value(v) for name, v in assignments.items()}
    out = []
    for field in df.schema.fields:
        key = field.name.lower()
        if key in new_values:
            out.append(
                F.when(hit, new_values[key].cast(field.dataType))
                .otherwise(_q(field.name))
                .alias(field.name)
            )
        else:
            out.append(_q(field.name))
    return df.select(*out)


def delete_rows(df: DataFrame, where: str | Column) -> DataFrame:
    """Remove rows where ``where`` is TRUE; rows where it is NULL stay."""
    return df.where(~is_true(where))


def merge_conflicts(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    batch_columns: Sequence[str] = (),
) -> DataFrame:
    """Keys of target rows that two or more source rows (per batch) would match.

    Output: the batch columns, the keys and ``n_source_rows``. NULL keys never match.
    Source rows are counted per key with map-side combining, so a key repeated in a
    large share of the source collapses before the shuffle; the target contributes only
    its key columns to a semi join.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & _q(k).isNotNull()
    counts = (
        source.where(not_null)
        .groupBy(*[_q(c) for c in [*batch_columns, *keys]])
        .agg(F.count(F.lit(1)).alias("n_source_rows"))
        .where(F.col("n_source_rows") >= 2)
    )
    matched = counts.join(target.select(*[_q(k) for k in keys]), list(keys), "left_semi")
    return matched.select(*[_q(c) for c in [*batch_columns, *keys]], "n_source_rows")


def merge_rows(
    target: DataFrame, source: DataFrame, condition: str, update: Mapping[str, str], insert: Mapping[str, str]
) -> DataFrame:
    """Target rows updated from the source rows they match, and new rows for the source's others.

    ``condition`` and the values of ``update`` and ``insert`` are SQL text in which ``target`` and
    ``source`` name the two sides. Updates read the old target row; columns without a value keep
    theirs, or are null in new rows. Every value is cast to its column's type. The column
    ``CHANGE`` says which rows were updated or inserted.

    A target row comes out once for each source row it matches, so the caller has to rule out (or
    count) repeats. Both sides are shuffled once by the condition's equal columns; either is
    broadcast only if adaptive execution finds it small.
    """
    unknown = ({*update} | {*insert}) - {*target.columns}
    if unknown:
        raise ValueError(f"cannot assign unknown columns {sorted(unknown)}")
    here, there = F.col("target.__here"), F.col("source.__there")
    old, new = target.withColumn("__here", F.lit(True)), source.withColumn("__there", F.lit(True))
    joined = old.alias("target").join(new.alias("source"), F.expr(condition), "full_outer")
    matched, added = here.isNotNull() & there.isNotNull(), here.isNull()

    def value(field) -> Column:
        name = field.name
        kept = F.col(f"target.`{name}`")
        updated = F.expr(update[name]).cast(field.dataType) if name in update else kept
        inserted = F.expr(insert[name]).cast(field.dataType) if name in insert else F.lit(None).cast(field.dataType)
        return F.when(added, inserted).when(matched, updated).otherwise(kept).alias(name)

    change = F.when(added, F.lit(INSERTED)).when(matched, F.lit(UPDATED)).alias(CHANGE)
    return joined.select(*map(value, target.schema.fields), change)


def multiset_diff(before: DataFrame, after: DataFrame, label: str = "change") -> DataFrame:
    """Rows gained ('added') and lost ('removed') between two tables of one schema.

    Rows compare whole (NULL equals NULL) as multisets: one output row per surplus copy.
    A single shuffle: both sides are tagged +1/-1, summed per distinct row, and the
    surplus is expanded back into copies.
    """
    cols = [_q(c) for c in before.columns]
    signed = before.select(*cols, F.lit(-1).alias("__d")).unionByName(
        after.select(*cols, F.lit(1).alias("__d"))
    )
    net = signed.groupBy(*cols).agg(F.sum("__d").alias("__net")).where(F.col("__net") != 0)
    return net.select(
        F.when(F.col("__net") > 0, "added").otherwise("removed").alias(label),
        *cols,
        F.explode(F.array_repeat(F.lit(1), F.abs(F.col("__net")).cast("int"))).alias("__copy"),
    ).drop("__copy")
