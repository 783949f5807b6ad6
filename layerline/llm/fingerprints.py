"""Near duplicates by 64-bit fingerprints (SimHash) that differ in few bits.

A text's fingerprint has a bit where most of its runs of three words have it in their hash, so
texts with mostly the same runs get fingerprints that differ little. Fingerprints that differ
in at most two bits are linked, and linked texts form a group.

Fingerprints are looked up by halves: if two differ in two bits at most, then one of their
halves differs in one bit at most. So every half is sought as it is and with each single bit
changed, and what is found is compared in full. Halves that many different fingerprints share
would give pairs without end; fingerprints that meet such a half are gathered around every
value within one bit of them instead. Two of them meet at such a value exactly if they differ in
two bits at most, and no value has more than 64 others within one bit.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from layerline.llm.components import connected_components
from layerline.llm.hot_keys import join_by_key
from layerline.llm.words import stored

RUN_WORDS, SEED, MAX_BITS = 3, 42, 2
#: Halves that more fingerprints share are crowded.
CROWDED = 100
_HASHED_AT_ONCE = 1 << 17
_LOWER = bytes(range(256)).lower()


def text_fingerprint(text: bytes) -> int:
    """The fingerprint as a signed number; 0 for a text without words.

    Words are split at white space of ASCII, whose capitals count as small letters. A text of
    fewer words than a run has is one run.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    ends, text = ends[min(RUN_WORDS, len(words)) - 1 :], b" ".join(words)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _HASHED_AT_ONCE):
        spans = map(slice, begins[at : at + _HASHED_AT_ONCE].tolist(), ends[at : at + _HASHED_AT_ONCE].tolist())
        hashes = np.fromiter(map(xxh64_intdigest, map(text.__getitem__, spans), repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.int64)[0])


@arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each whole text (null: 0)."""
    return pa.array((text_fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in texts), pa.int64())


def _with_bits_changed(value: Column, bits: int, only_set: bool = False) -> Column:
    """The value and all values that differ from it in one of the lowest ``bits`` bits; if
    ``only_set``, those alone that have one bit more."""
    changed = F.array(*(value.bitwiseXOR(F.lit(1 << k if k < 63 else -(1 << 63))) for k in range(bits)))
    return F.concat(F.array(value), F.filter(changed, lambda v: F.bit_count(v) > F.bit_count(value)) if only_set else changed)


def _halves(of_half) -> Column:
    """Lookup keys of both halves; the upper half's begin with one more bit."""
    print_ = F.col("print")
    low, high = print_.bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(print_, 32)
    return F.concat(of_half(low), F.transform(of_half(high), lambda v: v.bitwiseOR(F.lit(1 << 32))))


def close_fingerprints(spark: SparkSession, prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) by which all of the different ``print`` values that differ in at most two
    bits hang together."""
    table = stored(spark, prints.select(F.explode(_halves(F.array)).alias("half"), F.col("print").alias("other")), "fingerprint-halves")
    # Of two halves that differ in one bit, only that without the bit is changed to find the other.
    sought = prints.select("print", F.explode(_halves(lambda half: _with_bits_changed(half, 32, only_set=True))).alias("half"))
    full = stored(spark, table.groupBy("half").count().where(F.col("count") > crowded).select("half"), "fingerprint-crowds")
    # Spark takes the changed halves for as few as the fingerprints, and might send all to every task.
    pairs = sought.join(full, "half", "left_anti").join(table.hint("merge"), "half").where(
        (F.col("print") != F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= MAX_BITS)
    )
    among_many = sought.join(full, "half", "left_semi").select("print").distinct()
    around = among_many.select("print", F.explode(_with_bits_changed(F.col("print"), 64)).alias("middle"))
    met = around.groupBy("middle").agg(F.collect_list("print").alias("all"), F.min("print").alias("b")).where(F.size("all") > 1)
    return pairs.select(F.col("print").alias("a"), F.col("other").alias("b")).union(met.select(F.explode("all").alias("a"), "b"))


def fingerprint_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    A component is all documents that links lead to, and is named by the smallest ``doc_id`` among
    them (null if none has one). Repeated rows are kept; texts without words are linked by their
    fingerprint 0 like any others. No documents give no rows.
    """
    docs = stored(spark, docs.select("doc_id", fingerprint("text").alias("print")), "fingerprints")
    prints = stored(spark, docs.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "different-fingerprints")
    roots = connected_components(spark, close_fingerprints(spark, prints.select("print")))
    grouped = prints.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print")).drop("node")
    grouped = stored(spark, grouped, "fingerprint-groups")
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("prints"))
    named = join_by_key(grouped, names, "root", "prints").select("print", "copies", "component_id")
    found = join_by_key(docs, stored(spark, named, "fingerprint-names"), "print", "copies")
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return fingerprint_groups(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
