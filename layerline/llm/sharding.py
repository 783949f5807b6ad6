"""Shards of near equal size by a k-d tree over document metadata.

The tree splits the documents at a weighted quantile of the dimension in which they spread
widest, again and again, until there is a leaf for every shard; documents in one shard are
thus alike in length, source, language or id. Documents with the same value are split by
their hash, so one value may hold any part of them. The place of a split is found from sums
over ranges that narrow until the range left no longer matters; only a few numbers per node
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.llm.words import stored

VALUE_BITS, HASH_BITS, STEP_BITS = 20, 42, 16
TOLERANCE = 5e-4
ROWS_PER_RUN = 50_000

_DIMENSIONS = ("length", "source", "lang", "id")


def _name_place(name: str) -> Column:
    """A number that orders names by their first six bytes; null comes first."""
    return F.coalesce(F.conv(F.hex(F.rpad(F.substring(F.col(name).cast("binary"), 1, 6), 6, F.lit(b"\0"))), 16, 10).cast("double"), F.lit(0.0))


def _sized(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.log2(F.octet_length(text) + 8.0).alias("length"),
        _name_place("source").alias("source"),
        _name_place("lang").alias("lang"),
        F.coalesce(F.col("doc_id").cast("double"), F.lit(0.0)).alias("id"),
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("shard")), 64 - HASH_BITS).alias("hash"),
    )


def _listed(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A broadcast table of a few driver-side numbers; here one row per tree node at most."""
    values = F.array(*(F.struct(*(F.lit(x).cast("double" if isinstance(x, float) else "long").alias(c) for c, x in zip(columns.split(), row))) for row in rows))
    return F.broadcast(spark.range(1).select(F.inline(values)))


def split_places(spark: SparkSession, rows: DataFrame, splits: dict[int, tuple[int, float]]) -> dict[int, int]:
    """The key below which a node's share of its size lies, for nodes given as
    ``{shard: (dimension, share)}``."""
    places: dict[int, int] = {}
    shift = VALUE_BITS + HASH_BITS
    sought = [(shard, dimension, share, 0, 0.0, -1.0) for shard, (dimension, share) in splits.items()]
    while sought:
        above, shift = shift, max(shift - STEP_BITS, 0)
        key = F.element_at("keys", (F.col("dimension") + 1).cast("int"))
        within = Window.partitionBy("shard")
        sums = (
            rows.join(_listed(spark, sought, "shard dimension share low before whole"), "shard")
            .where(F.shiftright(key, above) == F.shiftright("low", above))
            .groupBy("shard", F.shiftright(key, shift).alias("range"))
            .agg(F.sum("size").alias("size"), *(F.first(c).alias(c) for c in ("dimension", "share", "before", "whole")))
            .withColumn("upto", F.col("before") + F.sum("size").over(within.orderBy("range")))
            .withColumn("whole", F.when(F.col("whole") < 0, F.sum("size").over(within).cast("double")).otherwise(F.col("whole")))
        )
        cut = F.min_by(F.struct("*"), "range").alias("cut")
        sought = []
        for row in sums.where("upto >= share * whole - 0.001").groupBy("shard").agg(cut).select("cut.*").collect():
            before, wanted = row["upto"] - row["size"], row["share"] * row["whole"]
            if shift == 0 or row["size"] <= TOLERANCE * row["whole"]:
                places[row["shard"]] = row["range"] + (wanted - before > row["size"] / 2) << shift
            else:
                sought.append((row["shard"], row["dimension"], row["share"], row["range"] << shift, before, row["whole"]))
    return places


def assign_shards(spark: SparkSession, rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (size, hash and the dimensions) with the column ``shard``, 0 to ``shards`` - 1.

    Sizes are near equal as far as single documents allow. An empty table stays empty.
    """
    low = rows.agg(*(F.coalesce(F.min(d), F.lit(0.0)) for d in _DIMENSIONS)).first()
    high = rows.agg(*(F.coalesce(F.max(d), F.lit(0.0)) for d in _DIMENSIONS)).first()
    top = (1 << VALUE_BITS) - 1
    values = [F.floor((F.col(d) - F.lit(a)) * F.lit(top / ((b - a) or 1.0))).cast("long") for d, a, b in zip(_DIMENSIONS, low, high)]
    keys = F.array(*(F.shiftleft(F.least(v, F.lit(top).cast("long")), HASH_BITS).bitwiseOR(F.col("hash")) for v in values))
    rows = stored(spark, rows.withColumn("keys", keys).withColumn("shard", F.lit(0).cast("long")).drop("hash", *_DIMENSIONS), "shard-keys")
    leaves = {0: shards}
    while any(n > 1 for n in leaves.values()):
        spread = [(F.max(F.col("keys")[d]) - F.min(F.col("keys")[d])).alias(str(d)) for d in range(len(_DIMENSIONS))]
        widest = {row["shard"]: max(range(len(_DIMENSIONS)), key=lambda d: row[str(d)]) for row in rows.groupBy("shard").agg(*spread).collect()}
        splits = {shard: (widest.get(shard, 0), n // 2 / n) for shard, n in leaves.items() if n > 1}
        places = split_places(spark, rows, splits)
        moves = [(shard, dimension, places.get(shard, 0), leaves[shard] // 2) for shard, (dimension, _) in splits.items()]
        stays = F.col("place").isNull() | (F.element_at("keys", (F.col("dimension") + 1).cast("int")) < F.col("place"))
        rows = (
            rows.join(_listed(spark, moves, "shard dimension place left_leaves"), "shard", "left")
            .withColumn("shard", F.when(stays, F.col("shard")).otherwise(F.col("shard") + F.col("left_leaves")))
            .drop("dimension", "place", "left_leaves")
        )
        for shard, _, _, left in moves:
            leaves[shard + left], leaves[shard] = leaves[shard] - left, left
    return rows


def number_slots(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with ``slot``, counting each shard's rows from 0 without gaps.

    Rows are numbered within small runs, whose beginnings follow from the runs' counts, so no
    task orders a whole shard.
    """
    runs = 8 + rows.count() // (shards * ROWS_PER_RUN)
    rows = rows.withColumn("_run", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(runs)))
    counts = rows.groupBy("shard", "_run").count()
    begins = counts.select("shard", "_run", (F.sum("count").over(Window.partitionBy("shard").orderBy("_run")) - F.col("count")).alias("_begin"))
    place = F.row_number().over(Window.partitionBy("shard", "_run").orderBy("doc_id", "text_crc32", "size")) - 1
    return rows.withColumn("_place", place).join(begins, ["shard", "_run"]).withColumn("slot", F.col("_begin") + F.col("_place")).drop("_run", "_begin", "_place")


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with shards of near equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = stored(spark, assign_shards(spark, stored(spark, _sized(docs), "shard-sizes"), shards), "shards")
    return number_slots(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard")
    )
