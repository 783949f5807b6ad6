"""Versioned tables: every version is a list of Parquet folders, kept in a small history table.

Layout under the table's path::

    data/<id>/[__part=<values>/]part-*.parquet     rows, written once and never changed
    _history/version=<n>/part-*.parquet            one row per version, with its folders
    _quality/version=<n>/run=<id>/part-*.parquet   optional check results

A change writes ordinary Parquet to a new folder and then adds one row to the history. Readers go
through the history, so they never see a failed write, and old versions stay as they were. The
history is itself written and read by Spark, on whatever store the session is set up for.

A partitioned table has a folder for every combination of values (or, with ``buckets``, for every
hash of them). Changes rewrite only the folders that hold affected rows; without partitions they
rewrite the whole table. The partition columns stay in the rows; the folder's name repeats them only
to tell null from empty text. One writer at a time changes a table.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.functions.sqltext import is_true
from layerline.operators import changes, quality
from layerline.session import path_exists, remove_folder

PART = "__part"
HISTORY = (
    "version bigint, ts_micros bigint, operation string, schema string, partition_by array<string>, buckets int, "
    "condition string, n_updated bigint, n_deleted bigint, n_inserted bigint, n_rows bigint, "
    "folders array<struct<path: string, part: string, n_rows: bigint>>"
)
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class TableNotFound(LookupError):
    pass


class VersionNotFound(LookupError):
    pass


class SchemaChangeError(ValueError):
    pass


class ConcurrentCommit(RuntimeError):
    pass


def to_micros(when: dt.datetime | str | int) -> int:
    """Microseconds since the epoch; naive datetimes and ISO text without offset are UTC."""
    if isinstance(when, int):
        return when
    if isinstance(when, str):
        when = dt.datetime.fromisoformat(when.strip().replace(" UTC", "+00:00"))
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return (when - _EPOCH) // dt.timedelta(microseconds=1)


class Folder(NamedTuple):
    path: str
    part: str | None
    n_rows: int


class Layout(NamedTuple):
    """How a table is divided: by the values of columns, or by their hash into ``buckets``."""

    partition_by: tuple[str, ...] = ()
    buckets: int | None = None

    def part(self) -> Column:
        """The part that a row belongs to, as text; null differs from every value."""
        values = [F.col(f"`{name}`") for name in self.partition_by]
        if self.buckets:
            return F.pmod(F.xxhash64(*values), F.lit(self.buckets)).cast("string")
        return F.concat_ws(",", *(F.coalesce(F.concat(F.lit("."), F.url_encode(v.cast("string"))), F.lit("null")) for v in values))

    def holds(self, part: str, wanted: Mapping[str, object]) -> bool:
        """Whether a part's partition columns have the wanted values."""
        found = dict(zip(self.partition_by, part.split(",")))
        for name, value in wanted.items():
            text = "null" if value is None else "." + urllib.parse.quote_plus(str(value), safe="*").replace("~", "%7E")
            if found[name] != text:
                return False
        return True


@dataclass(frozen=True)
class Commit:
    """One version: its folders, and what the change that made it did."""

    version: int
    ts_micros: int
    operation: str
    schema: T.StructType
    layout: Layout
    folders: tuple[Folder, ...]
    condition: str | None = None
    n_updated: int = 0
    n_deleted: int = 0
    n_inserted: int = 0
    n_rows: int = field(default=0)


class VersionedTable:
    """A table addressed by path, with versions, history and time travel."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits: list[Commit] = []

    # ----------------------------------------------------------------- history
    def log(self) -> list[Commit]:
        """All commits, oldest first. Commits already read are not read again."""
        known = len(self._commits)
        if path_exists(self.spark, f"{self.path}/_history/version={known}"):
            newer = self.spark.read.schema(HISTORY).parquet(f"{self.path}/_history").where(F.col("version") >= known)
            for row in newer.orderBy("version").collect():
                values = row.asDict()
                layout = Layout(tuple(values.pop("partition_by")), values.pop("buckets"))
                folders = tuple(Folder(*f) for f in values.pop("folders"))
                schema = T._parse_datatype_json_string(values.pop("schema"))
                self._commits.append(Commit(schema=schema, layout=layout, folders=folders, **values))
        return list(self._commits)

    def exists(self) -> bool:
        return bool(self.log())

    def history(self, details: bool = False) -> DataFrame:
        """``version``, ``timestamp`` and ``operation`` of every commit, newest first; with
        ``details`` also its condition, the rows it updated, deleted and inserted, and the rows
        that the table then had."""
        rows = [(c.version, c.ts_micros, c.operation, c.condition, c.n_updated, c.n_deleted, c.n_inserted, c.n_rows) for c in self.log()]
        schema = "version bigint, ts_micros bigint, operation string, condition string, n_updated bigint, n_deleted bigint, n_inserted bigint, n_rows bigint"
        found = self.spark.createDataFrame(rows, schema).withColumn("timestamp", F.timestamp_micros("ts_micros")).orderBy(F.desc("version"))
        more = ["condition", "n_updated", "n_deleted", "n_inserted", "n_rows"] if details else []
        return found.select("version", "timestamp", "operation", *more)

    def version_row_counts(self) -> DataFrame:
        """``version``, ``timestamp``, ``operation`` and ``n_rows`` of every version."""
        return self.history(details=True).select("version", "timestamp", "operation", "n_rows")

    def commit_at(self, version: int | None = None, as_of: dt.datetime | str | int | None = None) -> Commit:
        """The commit for a version number, for the version current at a time, or the latest.

        A time before the first version and an unknown version raise; a time after the
        last version gives the last.
        """
        log = self.log()
        if not log:
            raise TableNotFound(f"no committed version at {self.path}")
        if version is not None:
            if not 0 <= version < len(log):
                raise VersionNotFound(f"version {version} does not exist at {self.path}")
            return log[version]
        if as_of is not None:
            earlier = [c for c in log if c.ts_micros <= to_micros(as_of)]
            if not earlier:
                raise VersionNotFound(f"{as_of} is before the first version of {self.path}")
            return earlier[-1]
        return log[-1]

    # -------------------------------------------------------------------- read
    def read(self, version: int | None = None, as_of: dt.datetime | str | int | None = None) -> DataFrame:
        """Rows of a version (default: latest), with the stored schema and column order."""
        commit = self.commit_at(version, as_of)
        return self._rows(commit, commit.folders)

    def read_partitions(self, values: Mapping[str, object], version: int | None = None) -> DataFrame:
        """Rows whose partition columns equal ``values`` (``None``: null). No other folders are
        listed or read."""
        commit = self.commit_at(version)
        unknown = set(values) - set(commit.layout.partition_by)
        if unknown or commit.layout.buckets:
            raise ValueError(f"{self.path} has no folder for each value of {sorted(unknown or values)}")
        return self._rows(commit, [f for f in commit.folders if commit.layout.holds(f.part, values)])

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        """The latest rows of some parts (see ``parts_of``)."""
        commit = self.commit_at()
        return self._rows(commit, [f for f in commit.folders if f.part in parts])

    def parts_of(self, rows: DataFrame) -> set[str]:
        """The parts of this table that rows with its partition columns belong to."""
        return {r[0] for r in rows.select(self.commit_at().layout.part()).distinct().collect()}

    def parts_with(self, keys: DataFrame) -> set[str]:
        """The parts that now hold a row with one of ``keys``; reads no other columns."""
        return self.parts_of(self.read().join(keys, keys.columns, "left_semi"))

    def _rows(self, commit: Commit, folders: Collection[Folder]) -> DataFrame:
        paths = [f.path if f.path.startswith("/") or ":" in f.path else f"{self.path}/{f.path}" for f in folders]
        if not paths:
            return self.spark.createDataFrame([], commit.schema)
        return self.spark.read.schema(commit.schema).parquet(*paths)

    # ------------------------------------------------------------------- write
    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        buckets: int | None = None,
        timestamp: dt.datetime | str | int | None = None,
        operation: str = "WRITE",
        allow_schema_change: bool = False,
    ) -> Commit:
        """Replace all rows with ``df`` as a new version (the table is created if needed).

        The table is divided by ``partition_by``, into ``buckets`` if given; without either it
        stays divided as it was. A schema different from the latest version's fails unless
        ``allow_schema_change``; the failed attempt adds no version.
        """
        log = self.log()
        if log and not allow_schema_change and not _same_schema(log[-1].schema, df.schema):
            raise SchemaChangeError(
                f"schema of {self.path} would change from {log[-1].schema.simpleString()} to {df.schema.simpleString()}"
            )
        if partition_by is not None:
            layout = Layout(tuple(partition_by), buckets)
        else:
            layout = log[-1].layout if log and set(log[-1].layout.partition_by) <= set(df.columns) else Layout()
        folders, counts = self._store(df.withColumn(changes.CHANGE, F.lit(changes.INSERTED)), layout)
        return self._commit(operation, df.schema, layout, folders, counts, timestamp)

    def update(
        self, where: str | Column, assignments: Mapping[str, str | Column], timestamp: dt.datetime | str | int | None = None
    ) -> Commit | None:
        """Assign columns where the condition is TRUE; no version when no row matches."""
        return self._change_where("UPDATE", where, lambda df: changes.update_rows(df, where, assignments), changes.UPDATED, timestamp)

    def delete(self, where: str | Column, timestamp: dt.datetime | str | int | None = None) -> Commit | None:
        """Remove rows where the condition is TRUE; no version when no row matches."""
        return self._change_where("DELETE", where, lambda df: df, changes.DELETED, timestamp)

    def merge(
        self,
        source: DataFrame,
        on: str | Sequence[str],
        update: Mapping[str, str] | Sequence[str],
        insert: Mapping[str, str] | Sequence[str] | None = None,
        timestamp: dt.datetime | str | int | None = None,
    ) -> Commit | None:
        """Update the rows that a source row matches, insert the source rows that match none.

        ``on`` is a condition, ``update`` and ``insert`` give columns their values; all are SQL text
        in which ``target`` and ``source`` name the two sides. Names instead of a condition are
        columns that must be equal; names instead of values take the source's column of that name
        (``insert``: by default all that both sides have).

        Fails, committing nothing, if several source rows match one target row. A source that
        changes nothing commits nothing. Only parts that can hold a match are read and rewritten.
        """
        last = self.commit_at()
        keys = [] if isinstance(on, str) else list(on)
        condition = on if isinstance(on, str) else " AND ".join(f"target.`{k}` = source.`{k}`" for k in on)
        if insert is None:
            insert = [c for c in source.columns if c in last.schema.names]
        update, insert = (v if isinstance(v, Mapping) else {c: f"source.`{c}`" for c in v} for v in (update, insert))
        touched = last.folders
        if last.layout.partition_by:
            if set(last.layout.partition_by) <= set(keys):
                parts = self.parts_of(source)
            else:
                parts = self.parts_of(self.read().alias("target").join(source.alias("source"), F.expr(condition), "left_semi"))
            touched = tuple(f for f in last.folders if f.part in parts)
        merged = changes.merge_rows(self._rows(last, touched), source, condition, update, insert)
        folders, counts = self._store(merged, last.layout)
        # Every target row comes out of the join once, unless several source rows match it.
        repeated = counts["n_target"] - sum(f.n_rows for f in touched)
        if repeated or not counts["n_updated"] + counts["n_inserted"]:
            self._discard(folders)
            if repeated:
                raise changes.MergeConflict(f"several source rows match one row of {self.path} ({repeated} matches too many)")
            return None
        kept = tuple(f for f in last.folders if f not in touched)
        return self._commit("MERGE", last.schema, last.layout, kept + folders, counts, timestamp, condition)

    def upsert(self, df: DataFrame, keys: Sequence[str], timestamp: dt.datetime | str | int | None = None) -> Commit | None:
        """Rows of ``df`` (one per key) replace the rows with equal keys, null being equal to null.

        The parts that ``df`` belongs to are rewritten, so partition columns must be among the
        keys. An empty ``df`` commits nothing.
        """
        last = self.commit_at()
        if not set(last.layout.partition_by) <= set(keys):
            raise ValueError(f"{self.path} is partitioned by {last.layout.partition_by}, which are not all keys")
        df = df.select(*[F.col(f"`{n}`") for n in last.schema.names])
        parts = self.parts_of(df) if last.layout.partition_by else {None}
        touched = tuple(f for f in last.folders if f.part in parts)
        same = [F.col(f"old.`{k}`").eqNullSafe(F.col(f"new.`{k}`")) for k in keys]
        others = self._rows(last, touched).alias("old").join(df.alias("new"), same, "left_anti")
        rows = others.withColumn(changes.CHANGE, F.lit(None).cast("string")).unionByName(df.withColumn(changes.CHANGE, F.lit(changes.INSERTED)))
        folders, counts = self._store(rows, last.layout)
        if not counts["n_inserted"]:
            self._discard(folders)
            return None
        kept = tuple(f for f in last.folders if f not in touched)
        return self._commit("MERGE", last.schema, last.layout, kept + folders, counts, timestamp)

    def replace_partitions(
        self, df: DataFrame, timestamp: dt.datetime | str | int | None = None, operation: str = "WRITE", parts: Collection[str] = ()
    ) -> Commit:
        """Make each part that ``df`` has rows for, and those named by ``parts``, hold exactly these
        rows; the others keep their folders. ``df`` is computed once."""
        last = self.commit_at()
        if not last.layout.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        df = df.select(*[F.col(f"`{n}`") for n in last.schema.names]).withColumn(changes.CHANGE, F.lit(changes.INSERTED))
        folders, counts = self._store(df, last.layout)
        replaced = {f.part for f in folders} | set(parts)
        kept = tuple(f for f in last.folders if f.part not in replaced)
        counts["n_deleted"] = last.n_rows - sum(f.n_rows for f in kept)
        return self._commit(operation, last.schema, last.layout, kept + folders, counts, timestamp)

    def restore(self, version: int, timestamp: dt.datetime | str | int | None = None) -> Commit:
        """Commit an earlier version's rows as the newest version (no data is copied)."""
        old = self.commit_at(version)
        return self._commit("RESTORE", old.schema, old.layout, old.folders, {}, timestamp, f"version = {version}")

    def copy_to(self, dest: "VersionedTable", version: int | None = None) -> tuple[Commit, int]:
        """Write one version of this table as a new version of ``dest``, divided alike; returns the
        commit and the rows read back from ``dest``."""
        old = self.commit_at(version)
        new = dest.write(self._rows(old, old.folders), partition_by=old.layout.partition_by, buckets=old.layout.buckets)
        return new, dest.read(new.version).count()

    # -------------------------------------------------------------- validation
    def record_quality(self, version: int, results: DataFrame) -> DataFrame:
        """Store check results with the version they describe and return them as stored."""
        target = f"{self.path}/_quality/version={version}/run={uuid.uuid4().hex}"
        results.coalesce(1).write.parquet(target)
        return self.spark.read.schema(results.schema).parquet(target)

    # ---------------------------------------------------------------- internals
    def _change_where(self, operation, where, rewrite, change, timestamp) -> Commit | None:
        last = self.commit_at()
        hit = is_true(where)
        affected = self._rows(last, last.folders).where(hit)
        if last.layout.partition_by:
            parts = self.parts_of(affected)
            touched = tuple(f for f in last.folders if f.part in parts)
        else:
            touched = () if affected.isEmpty() else last.folders
        if not touched:
            return None
        marked = self._rows(last, touched).withColumn(changes.CHANGE, F.when(hit, F.lit(change)))
        folders, counts = self._store(rewrite(marked), last.layout)
        kept = tuple(f for f in last.folders if f not in touched)
        text = where if isinstance(where, str) else str(where)
        return self._commit(operation, last.schema, last.layout, kept + folders, counts, timestamp, text)

    def _store(self, rows: DataFrame, layout: Layout) -> tuple[tuple[Folder, ...], dict[str, int]]:
        """Write rows marked with what changed them to a new folder, and count the marks.

        Marks are counted in the tasks that write, after any shuffle: an earlier stage may run
        again, and would count its rows twice.
        """
        folder = f"data/{uuid.uuid4().hex}"
        if layout.partition_by:
            # Each task then writes few folders; adaptive execution splits a part with many rows.
            rows = rows.withColumn(PART, layout.part()).hint("rebalance", PART)
        mark, observation = F.col(changes.CHANGE), Observation(folder)
        counted = rows.observe(
            observation,
            F.count_if(~mark.eqNullSafe(F.lit(changes.DELETED))).alias("n_rows"),
            F.count_if(mark == changes.UPDATED).alias("n_updated"),
            F.count_if(mark == changes.DELETED).alias("n_deleted"),
            F.count_if(mark == changes.INSERTED).alias("n_inserted"),
            F.count_if(~mark.eqNullSafe(F.lit(changes.INSERTED))).alias("n_target"),
        )
        writer = counted.where(~mark.eqNullSafe(F.lit(changes.DELETED))).drop(changes.CHANGE).write
        (writer.partitionBy(PART) if layout.partition_by else writer).parquet(f"{self.path}/{folder}")
        names = ("n_rows", "n_updated", "n_deleted", "n_inserted", "n_target")
        counts = quality.observed(observation)
        if not counts:
            if not self.spark.read.schema("none string").parquet(f"{self.path}/{folder}").isEmpty():
                raise RuntimeError(f"rows written to {self.path}/{folder} were not counted")
            counts = dict.fromkeys(names, 0)
        if not layout.partition_by:
            return (Folder(folder, None, counts["n_rows"]),), counts
        if not counts["n_rows"]:
            return (), counts
        per_part = self.spark.read.schema(f"{PART} string").parquet(f"{self.path}/{folder}").groupBy(PART).count().collect()
        parts = [(row[0], row[1]) for row in per_part]
        return tuple(Folder(f"{folder}/{PART}={_escaped(part)}", part, n) for part, n in sorted(parts)), counts

    def _discard(self, folders: Sequence[Folder]) -> None:
        """Remove what this call has just written and will not commit."""
        for folder in {"/".join(f.path.split("/")[:2]) for f in folders}:
            remove_folder(self.spark, f"{self.path}/{folder}")

    def _commit(self, operation, schema, layout, folders, counts, timestamp, condition=None) -> Commit:
        log = self._commits
        if timestamp is None:
            ts = to_micros(dt.datetime.now(dt.timezone.utc))
            ts = max(ts, log[-1].ts_micros + 1) if log else ts
        else:
            ts = to_micros(timestamp)
            if log and ts < log[-1].ts_micros:
                raise ValueError("a commit cannot be earlier than the previous one")
        changed = {name: counts.get(name, 0) for name in ("n_updated", "n_deleted", "n_inserted")}
        commit = Commit(len(log), ts, operation, schema, layout, tuple(folders), condition, **changed, n_rows=sum(f.n_rows for f in folders))
        row = {
            "ts_micros": ts, "operation": operation, "schema": schema.json(), "partition_by": layout.partition_by, "buckets": layout.buckets,
            "condition": condition, **changed, "n_rows": commit.n_rows, "folders": [f._asdict() for f in commit.folders],
        }
        # One row, made where it is written: no Python worker has to start for it.
        history = self.spark.range(1, numPartitions=1).select(F.inline(F.array(F.from_json(F.lit(json.dumps(row)), HISTORY)))).drop("version")
        try:
            history.write.parquet(f"{self.path}/_history/version={commit.version}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            raise ConcurrentCommit(f"version {commit.version} of {self.path} was committed by another writer") from None
        self._commits.append(commit)
        return commit


def _escaped(part: str) -> str:
    """A part's text as Spark writes it in a folder's name."""
    return part.replace("%", "%25").replace("*", "%2A")


def _same_schema(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]
