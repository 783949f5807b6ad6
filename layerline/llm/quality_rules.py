"""Quality rules whose cutoffs keep the share of good texts they reject under a limit.

Each text gets a few measures (share of symbols, capitals, repeated lines, ...), higher
meaning worse. Labelled texts are halved: one half proposes rule sets of rising strictness
(the upper quantiles of the good texts' measures, per stratum), the other half tests each
set. A set is admitted in a stratum only if an exact binomial bound on its share of
rejected good texts stays under ``max_false_rejection``, with the error probability divided
by the number of tests made. Of the admitted sets the mildest that still catches what the
best one catches is used; a stratum with no admitted set rejects nothing beyond the fixed
base rules.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from layerline.llm.words import WHITE_SPACE, mix, span_hashes, stored, sums_by_text, text_groups, words_of

MEASURES = ("symbol_share", "capital_share", "mark_share", "repeated_line_share", "repeated_word_share", "doubled_word_share", "chars_per_word")
#: Rule sets from mild to strict: the share of good texts above the cutoff when it is
#: proposed, and a factor and a summand that move the cutoff further up.
STRICTNESS = ((0.0, 1.5, 0.02), (0.0, 1.2, 0.01), (0.0, 1.0, 0.0), (0.001, 1.0, 0.0), (0.003, 1.0, 0.0))
MAX_FALSE_REJECTION = 0.02
ERROR_PROBABILITY = 0.05

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_lines", "n_dup_lines", "n_repeat_words", "n_doubled_words")
_WINDOW = 8


def _byte_class(members: bytes) -> np.ndarray:
    table = np.zeros(256, np.int8)
    table[list(members)] = 1
    return table


_SYMBOL = _byte_class(b"#*$%&|<>")
_CAPITAL = _byte_class(bytes(range(ord("A"), ord("Z") + 1)))
_MARK = _byte_class(b"!?~^_=+\\/")
#: Every character counts at its first byte, unless it is white space.
_CHARACTER = 1 - _byte_class(WHITE_SPACE + bytes(range(0x80, 0xC0)))


@arrow_udf(StructType([StructField(c, LongType()) for c in _COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts over each whole text; a null text counts as empty."""
    columns: dict[str, list[np.ndarray]] = {c: [np.zeros(0, np.int64)] for c in _COUNTS}
    for group in text_groups(texts):
        data, bounds, words = group.data, group.bounds, words_of(group)
        columns["n_words"].append(np.diff(words.first))
        for name, table in (("word_chars", _CHARACTER), ("n_symbols", _SYMBOL), ("n_capitals", _CAPITAL), ("n_marks", _MARK)):
            columns[name].append(sums_by_text(table[data], bounds))
        lines, repeated = _lines(data, bounds, words.starts)
        columns["n_lines"].append(lines)
        columns["n_dup_lines"].append(repeated)
        doubled = np.zeros(len(words.hashes), bool)
        doubled[1:] = words.hashes[1:] == words.hashes[:-1]
        doubled[words.first[words.first < len(doubled)]] = False
        columns["n_doubled_words"].append(sums_by_text(doubled, words.first))
        columns["n_repeat_words"].append(_repeated_words(words.hashes, words.first))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(columns[c]), pa.int64()) for c in _COUNTS], list(_COUNTS))


def _twins(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal values of one text together, and whether each value in
    that order equals the one before it."""
    keys = mix(values + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order[1:]] == keys[order[:-1]]
    return order, same


def _lines(data: np.ndarray, bounds: np.ndarray, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them that equal an earlier line, per text."""
    size = len(bounds) - 1
    if not len(data):
        return np.zeros(size, np.int64), np.zeros(size, np.int64)
    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    ends = ends - (data[ends - 1] == ord("\n"))
    filled = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(bounds, starts, "right") - 1
    order, same = _twins(span_hashes(data, starts, ends), text)
    return np.bincount(text, minlength=size), np.bincount(text[order[same]], minlength=size)


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words that lie in a run of eight words found twice or more in the same text."""
    n = len(hashes)
    if n < _WINDOW:
        return np.zeros(len(first) - 1, np.int64)
    runs, factor = np.zeros(n - _WINDOW + 1, np.uint64), 1
    for k in range(_WINDOW):
        runs += hashes[k : k + len(runs)] * np.uint64(factor)
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.flatnonzero(text[: len(runs)] == text[_WINDOW - 1 :])
    order, same = _twins(runs[whole], text[whole])
    same[:-1] |= same[1:]
    edges = np.zeros(n + 1, np.int64)
    found = whole[order[same]]
    edges[found] += 1
    edges[found + _WINDOW] -= 1
    return sums_by_text(np.cumsum(edges[:-1]) > 0, first)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality`` of counts and measures of each whole text."""
    counts = docs.withColumn("quality", text_counts(F.col(text)))

    def share(part: str, whole: str) -> Column:
        return F.col(f"quality.{part}") / F.greatest(F.col(f"quality.{whole}"), F.lit(1))

    measures = {
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "mark_share": share("n_marks", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "doubled_word_share": share("n_doubled_words", "n_words"),
        "chars_per_word": share("word_chars", "n_words"),
    }
    base_failed = (F.col("quality.n_words") < 20) | (100 * F.col("quality.n_repeat_words") > 30 * F.col("quality.n_words"))
    return counts.withColumn(
        "quality",
        F.struct("quality.*", F.array(*(measures[m] for m in MEASURES)).alias("measures"), base_failed.alias("base_failed")),
    )


def binomial_tail(rejected: int, good: int, limit: float) -> float:
    """Chance of at most ``rejected`` in ``good`` draws when each has probability ``limit``;
    under the allowed error, the exact upper bound of the share is below the limit."""
    if good == 0 or rejected >= good * limit:
        return 1.0
    log_term = (
        math.lgamma(good + 1) - math.lgamma(rejected + 1) - math.lgamma(good - rejected + 1)
        + rejected * math.log(limit) + (good - rejected) * math.log1p(-limit)
    )
    term, total, k = 1.0, 1.0, rejected
    while k > 0 and term > 1e-17 * total:
        term *= k * (1 - limit) / ((good - k + 1) * limit)
        total, k = total + term, k - 1
    return min(1.0, total * math.exp(log_term))


@F.udf(IntegerType())
def _admitted_level(n_good, false_rejections, caught, tests, limit, error):
    passed = [k for k, wrong in enumerate(false_rejections) if binomial_tail(wrong, n_good, limit) <= error / tests]
    if not passed:
        return None
    best = max(caught[k] for k in passed)
    return min(k for k in passed if caught[k] >= 0.99 * best)


def fit_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_probability: float = ERROR_PROBABILITY,
) -> DataFrame:
    """One row per stratum with the ``cutoffs`` (one per measure) of its admitted rule set.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good). Documents whose labels are null or
    contradict each other aren't used. Texts that fail the base rules aren't either, as the
    measures don't decide on them. Without labels the result is empty.
    """
    agreed = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("_most")).where("good = _most")
    known = (
        measured.where(~F.col("quality.base_failed"))
        .select("doc_id", F.col(stratum).alias("stratum"), F.col("quality.measures").alias("measures"))
        .join(agreed.select("doc_id", "good"), "doc_id")
        .withColumn("tests", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 1)
    )
    shares = F.array(*(F.lit(1.0 - share) for share, _, _ in STRICTNESS))
    margins = F.array(*(F.struct(F.lit(factor).alias("factor"), F.lit(more).alias("more")) for _, factor, more in STRICTNESS))

    def cutoffs(measure: int) -> Column:
        upper = F.percentile_approx(F.col("measures")[measure], shares, F.lit(20_000))
        return F.zip_with(upper, margins, lambda cutoff, margin: cutoff * margin["factor"] + margin["more"])

    proposed = known.where("good = 1 AND NOT tests").groupBy("stratum").agg(F.array(*map(cutoffs, range(len(MEASURES)))).alias("levels"))
    tested = known.where("tests").withColumnRenamed("stratum", "_stratum").join(proposed, F.col("_stratum").eqNullSafe(F.col("stratum")))

    def rejected(level: int) -> Column:
        return F.exists(F.arrays_zip("measures", "levels"), lambda x: x["measures"] > x["levels"][level])

    counted = tested.groupBy("stratum").agg(
        F.sum("good").alias("n_good"),
        F.array(*(F.count_if(rejected(k) & (F.col("good") == 1)) for k in range(len(STRICTNESS)))).alias("false_rejections"),
        F.array(*(F.count_if(rejected(k) & (F.col("good") == 0)) for k in range(len(STRICTNESS)))).alias("caught"),
        F.first("levels").alias("levels"),
    )
    tests = counted.agg((F.count("*") * len(STRICTNESS)).alias("tests"))
    level = _admitted_level("n_good", "false_rejections", "caught", "tests", F.lit(max_false_rejection), F.lit(error_probability))
    return (
        counted.join(F.broadcast(tests))
        .withColumn("level", level)
        .where("level IS NOT NULL")
        .select("stratum", "level", "n_good", F.transform("levels", lambda x: x[F.col("level")]).alias("cutoffs"))
    )


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with the boolean ``kept``: passes the base rules and its stratum's cutoffs."""
    rules = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    beyond = F.exists(F.arrays_zip(F.col("quality.measures").alias("m"), F.col("_cutoffs").alias("c")), lambda x: x["m"] > x["c"])
    return (
        measured.join(rules, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
        .withColumn("kept", ~F.col("quality.base_failed") & ~F.coalesce(beyond, F.lit(False)))
        .drop("_stratum", "_cutoffs")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    measured = stored(spark, measure(docs).select("doc_id", "lang", "quality"), "text-quality")
    cutoffs = fit_cutoffs(measured, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge(measured, cutoffs).select(
        "doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")), "kept"
    )
