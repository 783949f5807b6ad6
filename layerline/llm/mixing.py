"""Mixing sources to target weights, with a limit on how often a text is repeated.

Water-filling sets the targets: a source gets its weight's part of the whole, but at most
``max_epochs`` times its own size; what is cut off goes to the other sources by weight until
none is above its limit. With the sources sorted by size over weight, the full ones come
first, so running sums give the same result as repeated clamping.

Each text is then taken as many whole times as its source's target holds its size, and a
seeded selection of the source's texts once more. The selection is all texts whose seeded
number lies below a limit; sums over 4096 ranges of that number find the range of the limit,
and only the texts in that range are put in order to find the limit itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.llm.words import stored

RANGE_BITS = 12
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def lot(seed: int, key: str = "doc_id") -> Column:
    """A seeded number from 0 to 2**63 - 1 for each key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1)


def fill_targets(sources: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """``sources`` (source, source_size, weight) with the ``target`` size of each.

    The targets add up to ``share`` of all sizes, or to all limits if those are less. Sources
    of equal ratio and sources without texts are no special cases; an empty table stays so.
    """
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = F.col("limit") * F.col("weight_left") <= F.col("weight") * F.col("size_left")
    return (
        sources.withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("whole", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("size_left", F.col("whole") - F.sum("limit").over(filling) + F.col("limit"))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight"))
        .withColumn("full", full)
        .withColumn("rest", F.col("whole") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything))
        .withColumn("open_weight", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("rest") * F.col("weight") / F.col("open_weight")))
        .select("source", "source_size", "weight", F.col("target").cast("double"))
    )


def plan_repeats(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``whole`` repeats of each source's texts and the ``lot_limit``
    below which a text is taken once more. ``sized`` holds source, size and lot of all texts."""
    size = F.greatest(F.col("source_size"), F.lit(1))
    plan = targets.withColumn("whole", F.floor(F.col("target") / size + 1e-12)).withColumn(
        "more", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    )
    span = F.shiftright("lot", 63 - RANGE_BITS)
    ranges = sized.groupBy("source", span.alias("range")).agg(F.sum("size").alias("range_size"))
    upto = Window.partitionBy("source").orderBy("range")
    ranges = ranges.withColumn("before", F.sum("range_size").over(upto) - F.col("range_size")).withColumnRenamed("source", "_source")
    edge = (
        plan.join(ranges, F.col("source").eqNullSafe(F.col("_source")))
        .where("before < more AND more <= before + range_size + 1e-6")
        .groupBy("source", "source_size", "target", "whole", "more")
        .agg(F.min("range").alias("range"), F.min("before").alias("before"))
    )
    inside = sized.withColumnRenamed("source", "_source").join(edge, F.col("source").eqNullSafe(F.col("_source")) & (span == F.col("range")))
    order = Window.partitionBy("source").orderBy("lot", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beyond = F.col("before") + F.sum("size").over(order) - F.col("size") / 2 > F.col("more")
    limits = (
        inside.withColumn("beyond", beyond)
        .groupBy("source")
        .agg(F.coalesce(F.min(F.when(F.col("beyond"), F.col("lot"))), F.max("lot") + 1).alias("lot_limit"))
        .withColumnRenamed("source", "_source")
    )
    return (
        plan.join(limits, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", "target", "whole", F.coalesce("lot_limit", F.lit(0)).alias("lot_limit"))
    )


def with_repeats(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``docs`` with their source's ``source_size`` and ``target``, and how often each is taken."""
    plan = plan.select(F.col("source").alias("_source"), "source_size", "target", F.col("whole").alias("_whole"), F.col("lot_limit").alias("_limit"))
    taken = F.col("_whole") + (lot(seed) < F.col("_limit")).cast("long")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("repeats", taken).drop("_source", "_whole", "_limit")


def weights_in_order(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with the given weights in turn, by source name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.element_at(listed, (place % len(weights) + 1).cast("int")))


def mix_plan(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Size of each document (doc_id, source, size), and the plan of each source."""
    sized = stored(spark, docs.select("doc_id", "source", word_count().alias("size"), lot(seed).alias("lot")), "mix-sizes")
    sources = weights_in_order(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    plan = plan_repeats(sized, fill_targets(sources, share, max_epochs))
    return sized, stored(spark, plan, "mix-plan")


def mixed_documents(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized, plan = mix_plan(spark, docs, seed=seed)
    return with_repeats(sized, plan, seed).select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))
