"""Near-duplicate texts: a join of word sets by Jaccard similarity along chosen paths.

A text is the set of its runs of five words. In every repetition a set takes a path: at each
step it picks, by a hash keyed with the path so far, one of its members. Two sets stay
together for another step with a chance equal to their similarity. Sets on one path form a
bucket; a bucket that is too large is split by one more step. Within buckets all sets are
compared exactly. With similarity 0.8 and at most four steps, a pair is missed in all
repetitions less than twice in a thousand times.

Buckets that stay large after the last step (many near copies of one text) are compared in
blocks, so that every pair is still seen by some task, while rows grow with the sets and not
with the pairs. Texts with equal sets are one set throughout. A pair that meets in several
buckets is counted in the first only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from layerline.llm.components import connected_components
from layerline.llm.words import mix, shingles, stored, text_groups, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
REPETITIONS = 12
FIRST_STEP, LAST_STEP = 2, 4
BLOCK = 512
_COLUMNS_AT_ONCE = 4096


def _word_sets(texts: pa.Array):
    """For groups of texts: all set members in order, and where each text's begin."""
    for group in text_groups(texts):
        values, first = shingles(words_of(group), SHINGLE_WORDS)
        sets = [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:])]
        yield np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[bounds])


def _set_numbers(members: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One number per set, equal for equal sets; none for an empty set."""
    numbers = mix(_sums(mix(members), bounds) ^ mix(_sums(members, bounds)))
    return pa.array(numbers.view(np.int64), mask=np.diff(bounds) == 0)


def _paths(members: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per non-empty set and repetition, the path after each step from the first one used."""
    sizes = np.diff(bounds)
    sizes, begins = sizes[sizes > 0], bounds[:-1][sizes > 0]
    out = np.empty((len(sizes), REPETITIONS, LAST_STEP - FIRST_STEP + 1), np.uint64)
    for repetition in range(REPETITIONS if len(sizes) else 0):
        path = np.full(len(sizes), mix(np.array([repetition + 1], np.uint64))[0])
        for step in range(1, LAST_STEP + 1):
            keyed = (members ^ np.repeat(path, sizes)) * np.uint64(0x9E3779B97F4A7C15)
            keyed ^= keyed >> np.uint64(29)
            keyed *= np.uint64(0xBF58476D1CE4E5B9)
            path = mix(path + np.minimum.reduceat(keyed, begins))
            if step >= FIRST_STEP:
                out[:, repetition, step - FIRST_STEP] = path
    return out.view(np.int64)


@arrow_udf(StructType([StructField("number", LongType()), StructField("paths", ArrayType(LongType(), False))]))
def set_paths(texts: pa.Array) -> pa.Array:
    """Number and paths of each text's set; both null for a text without words."""
    numbers, paths, sizes = [pa.array([], pa.int64())], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for members, bounds in _word_sets(texts):
        numbers.append(_set_numbers(members, bounds))
        paths.append(_paths(members, bounds).ravel())
        sizes.append((np.diff(bounds) > 0) * REPETITIONS * (LAST_STEP - FIRST_STEP + 1))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(paths)))
    return pa.StructArray.from_arrays([pa.concat_arrays(numbers), lists], ["number", "paths"])


@arrow_udf(StructType([StructField("number", LongType()), StructField("members", ArrayType(LongType(), False))]))
def set_members(texts: pa.Array) -> pa.Array:
    """Number and members of each text's set."""
    numbers, parts, sizes = [pa.array([], pa.int64())], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for members, bounds in _word_sets(texts):
        numbers.append(_set_numbers(members, bounds))
        parts.append(members)
        sizes.append(np.diff(bounds))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts).view(np.int64)))
    return pa.StructArray.from_arrays([pa.concat_arrays(numbers), lists], ["number", "members"])


def _buckets(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """Members of all buckets of two or more: number, repetition, bucket and its size."""
    steps = LAST_STEP - FIRST_STEP + 1
    rows = sets.select("number", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(REPETITIONS - 1)), lambda r: F.slice("paths", r * steps + 1, steps))).alias("repetition", "steps"))
    done = []
    for step in range(steps):
        rows = rows.withColumn("bucket", F.col("steps")[step])
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("bucket_size")).where("bucket_size > 1")
        rows = rows.drop("bucket_size").join(sizes, "bucket")
        last = step == steps - 1
        done.append((rows if last else rows.where(F.col("bucket_size") <= BLOCK)).select("number", "repetition", "bucket", "bucket_size"))
        rows = rows.where(F.col("bucket_size") > BLOCK)
    return done[0].union(done[1]).union(done[2])


def _without_repeats(buckets: DataFrame) -> DataFrame:
    """Of buckets with the same members only one."""
    alike = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("number").cast("decimal(38,0)")).alias("members"))
    return buckets.join(alike.groupBy("n", "members").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket")


def _shared(members: list[np.ndarray]) -> np.ndarray:
    """Number of members that each pair of sets has in common."""
    everything = np.concatenate(members)
    owner = np.repeat(np.arange(len(members)), [len(m) for m in members])
    order = np.argsort(everything, kind="stable")
    everything, owner = everything[order], owner[order]
    new = np.ones(len(everything), bool)
    new[1:] = everything[1:] != everything[:-1]
    column = np.cumsum(new) - 1
    often = np.bincount(column)[column] > 1
    owner, column = owner[often], column[often]
    column = np.unique(column, return_inverse=True)[1]
    common = np.zeros((len(members), len(members)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, (low, low + _COLUMNS_AT_ONCE))
        table = np.zeros((len(members), _COLUMNS_AT_ONCE if len(members) > 8 else column[b - 1] - low + 1), np.float32)
        table[owner[a:b], column[a:b] - low] = 1
        common += table @ table.T
    return common


def _linked(cell: dict, similarity: float) -> list[dict]:
    """For the sets of a cell that have a link in it: new links, and a set to join up with."""
    rows = cell["sets"]
    common = _shared([np.array(row["members"], np.int64) for row in rows])
    sizes = np.array([len(row["members"]) for row in rows])
    # Half a thousandth of a member is less than any real difference and more than rounding.
    alike = common >= similarity * (sizes[:, None] + sizes - common) - 5e-4
    blocks = np.array([row["block"] for row in rows])
    if cell["across"]:
        alike &= blocks[:, None] != blocks
    np.fill_diagonal(alike, False)
    one, other = np.nonzero(alike)
    places = np.array([row["places"] for row in rows], np.int64)
    met = (places[one] == places[other]) & (places[one] != 0)
    new = places[one, met.argmax(1)] == cell["bucket"]
    links = np.bincount(one[new], minlength=len(rows))
    numbers = [row["number"] for row in rows]
    root = np.arange(len(rows))
    while True:
        lower = root.copy()
        np.minimum.at(lower, one, root[other])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    return [{"number": numbers[k], "links": int(links[k]), "partner": numbers[root[k]]} for k in np.unique(one)]


def _compare(similarity: float):
    found = ArrayType(StructType([StructField("number", LongType()), StructField("links", LongType()), StructField("partner", LongType())]))

    @arrow_udf(found)
    def compare(cells: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("number", pa.int64()), ("links", pa.int64()), ("partner", pa.int64())]))
        return pa.array([_linked(cell.as_py(), similarity) for cell in cells], kind)

    return compare


def similar_sets(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """The set number of every document, and (number, root, n_links) of the sets with links."""
    numbered = stored(spark, docs.select("doc_id", set_paths("text").alias("set")).select("doc_id", "set.*"), "set-paths")
    sets = numbered.where("number IS NOT NULL").groupBy("number").agg(F.min("doc_id").alias("doc_id"), F.first("paths").alias("paths"))
    buckets = stored(spark, _without_repeats(stored(spark, _buckets(spark, sets), "buckets")), "buckets")

    places = buckets.groupBy("number").agg(F.map_from_entries(F.collect_list(F.struct("repetition", "bucket"))).alias("in"))
    places = places.select("number", F.transform(F.sequence(F.lit(0), F.lit(REPETITIONS - 1)), lambda r: F.coalesce(F.col("in")[r], F.lit(0))).alias("places"))
    wanted = places.join(numbered.where("number IS NOT NULL").groupBy("number").agg(F.min("doc_id").alias("_id")), "number")
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")))
    members = texts.withColumn("set", set_members("text")).where("set.number = number").select("number", "places", "set.members").dropDuplicates(["number"])
    members = stored(spark, members, "set-members")

    blocks = F.ceil(F.col("bucket_size") / BLOCK).cast("int")
    cells = (
        buckets.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("number"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("number", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .join(members, "number")
        .groupBy("bucket", "low", "high")
        .agg(F.collect_list(F.struct("number", "block", "places", "members")).alias("sets"))
    )
    cell = F.struct("bucket", (F.col("low") != F.col("high")).alias("across"), "sets")
    links = stored(spark, cells.select(F.explode(_compare(similarity)(cell)).alias("link")).select("link.*"), "set-links")
    roots = connected_components(spark, links.select(F.col("number").alias("a"), F.col("partner").alias("b")))
    counted = links.groupBy("number").agg(F.sum("links").alias("n_links"))
    return numbered.select("doc_id", "number"), counted.join(roots, F.col("number") == F.col("node")).select("number", "root", "n_links")


def similarity_classes(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its class (the lowest doc_id in it), the number of different
    texts it is linked to, and the number of documents with its own set of word runs.

    Documents without words are in a class of their own each; a null text has no words.
    """
    numbered, linked = similar_sets(spark, docs, similarity)
    sets = numbered.where("number IS NOT NULL").groupBy("number").agg(F.count("*").alias("n_copies"), F.min("doc_id").alias("first_id"))
    sets = sets.join(linked, "number", "left").withColumn("root", F.coalesce("root", "number"))
    classes = sets.groupBy("root").agg(F.min("first_id").alias("class_id"))
    sets = sets.join(classes, "root").select("number", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    return numbered.join(sets, "number", "left").select(
        "doc_id",
        F.when(F.col("number").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similarity_classes(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
