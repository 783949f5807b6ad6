"""The patient registry as a versioned table, changed by a script of commits.

The script (``roster_ops``) is a short list of commits in ``op_id`` order: ``UPDATE`` with
a SQL condition and a JSON object of SQL assignments, ``DELETE`` with a condition, and
``MERGE`` of a batch of ``roster_changes`` by patient id. Each commit that changes rows
becomes the next version at its ``committed_at`` time; a commit that matches no row adds
no version, nor does a merge in which several changes match one patient: it is refused.
"""

from __future__ import annotations

import json

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.operators.changes import MergeConflict
from layerline.tables import VersionedTable

KEY = "id"
MERGED_COLUMNS = ["name"]
# Version 0 of the registry history: the registry as exported, committed at this time.
FIRST_COMMIT = "2025-03-01T08:00:00+00:00"


class Outcome(NamedTuple):
    """What became of one step of the script; ``version`` is None unless it was committed."""

    op_id: int
    status: str
    version: int | None


def replay(table: VersionedTable, ops: DataFrame, change_batches: DataFrame) -> list[Outcome]:
    """Apply the commit script to ``table`` in ``op_id`` order; it goes on after a refused merge."""
    at = F.unix_micros("committed_at").alias("at")
    script = ops.select("op_id", at, "operation", "condition", "assignments", "batch_id").orderBy("op_id").collect()
    outcomes = []
    for op in script:
        kind, status = op.operation.upper(), "NO_MATCH"
        try:
            if kind == "UPDATE":
                commit = table.update(op.condition, json.loads(op.assignments), timestamp=op.at)
            elif kind == "DELETE":
                commit = table.delete(op.condition, timestamp=op.at)
            elif kind == "MERGE":
                batch = change_batches.where(F.col("batch_id") == F.lit(op.batch_id)).select(KEY, *MERGED_COLUMNS)
                commit = table.merge(batch, [KEY], MERGED_COLUMNS, timestamp=op.at)
            else:
                raise ValueError(f"unknown operation {op.operation!r} in commit {op.op_id}")
        except MergeConflict:
            commit, status = None, "REFUSED"
        outcomes.append(Outcome(op.op_id, "COMMITTED" if commit else status, commit.version if commit else None))
    return outcomes


def commit_report(table: VersionedTable, ops: DataFrame, outcomes: list[Outcome]) -> DataFrame:
    """What the first write and every step of the script did, from the table's history.

    Counts and row numbers come from the history's details; a step that committed nothing has
    no counts, and the rows of the last version before it.
    """
    spark, rows, n_rows = table.spark, [], 0
    n_rows_at = {c.version: c.n_rows for c in table.log()}
    for outcome in [Outcome(0, "COMMITTED", 0), *outcomes]:
        n_rows = n_rows_at.get(outcome.version, n_rows)
        rows.append((*outcome, n_rows))
    steps = spark.createDataFrame(rows, "op_id int, status string, version bigint, n_rows bigint")
    details = table.history(details=True).drop("n_rows", "condition").withColumnRenamed("operation", "done")
    script = ops.select("op_id", "committed_at", "operation", "condition", "batch_id")
    found = steps.join(details, "version", "left").join(script, "op_id", "left")
    counts = [F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_updated", "n_deleted", "n_inserted")]
    return found.select(
        "op_id", "version", F.coalesce("committed_at", "timestamp").alias("committed_at"), F.coalesce("operation", "done").alias("operation"),
        "condition", F.col("batch_id").cast("int"), "status", *counts, "n_rows",
    )


def condition_truth_counts(registry: DataFrame, ops: DataFrame) -> DataFrame:
    """For each UPDATE or DELETE of the script, how many registry rows make its condition
    TRUE, FALSE and NULL. All conditions are evaluated in one pass over the registry."""
    conditions = (
        ops.where(F.upper("operation").isin("UPDATE", "DELETE"))
        .select("op_id", "condition")
        .orderBy("op_id")
        .collect()
    )
    if not conditions:
        return registry.sparkSession.createDataFrame(
            [], "op_id int, n_true bigint, n_false bigint, n_null bigint"
        )
    aggs = []
    for i, op in enumerate(conditions):
        cond = F.expr(op.condition)
        aggs += [
            F.count_if(cond).alias(f"t{i}"),
            F.count_if(~cond).alias(f"f{i}"),
            F.count_if(cond.isNull()).alias(f"n{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(op.op_id).cast("int").alias("op_id"),
                F.col(f"t{i}").cast("bigint").alias("n_true"),
                F.col(f"f{i}").cast("bigint").alias("n_false"),
                F.col(f"n{i}").cast("bigint").alias("n_null"),
            )
            for i, op in enumerate(conditions)
        ]
    )
    return registry.agg(*aggs).select(F.inline(rows))
