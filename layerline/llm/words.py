"""Words of whole texts as hash arrays, for operators that compare texts word by word.

A word is a run of characters other than space and the ASCII controls tab to carriage
return. Texts are handled in groups of half a megabyte, so memory follows the group or,
where it is longer, the single text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from layerline.session import fresh_folder

WHITE_SPACE = b" \t\n\r\v\f"
GROUP_BYTES = 1 << 19

#: Makes Spark remove a query's shuffle files at its end, not when the driver next collects garbage.
SHUFFLE_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class TextGroup(NamedTuple):
    """Some consecutive texts of a column: their bytes, and where each begins and ends."""

    row: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a group: byte spans, hashes, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_groups(texts: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[TextGroup]:
    """The texts (null: empty) in groups of at most ``group_bytes``, or of one text."""
    texts = texts.fill_null(pa.scalar("", texts.type))
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + group_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield TextGroup(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
    give_back_memory()


def give_back_memory() -> None:
    """Return freed memory to the system. Python workers live on from stage to stage, and what
    they keep for later is missing in the next one."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that nearby values get unrelated hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and don't overlap."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(int(np.searchsorted(ends, starts[at] + GROUP_BYTES, "right")), at + 1)
        low, high = starts[at], ends[to - 1]
        up, down = _power_tables(max(int(high - low) + 1, GROUP_BYTES + 1))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=sums[1:])
        begin, end = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)
        at = to
    return mix(hashes)


def words_of(group: TextGroup) -> Words:
    """Every word of the group's texts."""
    data, bounds = group.data, group.bounds
    inside = ~_IS_SPACE[data]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    finishes[:-1] &= ~inside[1:]
    finishes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, bounds))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the index of each text's first one.

    A text of fewer words has one run, of all its words; a text without words has none.
    """
    counts = np.diff(words.first)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    begins = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    n, total, factor = len(words.hashes), np.zeros(len(words.hashes), np.uint64), 1
    for k in range(size):
        total += padded[k : k + n] * np.uint64(factor)
        factor = factor * _STEP % (1 << 64)
    values = total[begins]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        factor, value = 1, 0
        for word in words.hashes[words.first[text] : words.first[text + 1]].tolist():
            value = (value + word * factor) % (1 << 64)
            factor = factor * _STEP % (1 << 64)
        values[first[text]] = value
    return mix(values), first


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of neighbouring bounds."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """The frame written as Parquet to the session's shared folder and read again, so that
    later stages neither repeat its work nor depend on the executors that did it. What was
    shuffled for it is removed at once, as nothing reads it again."""
    path = fresh_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEAN_UP, "false")
    spark.conf.set(SHUFFLE_CLEAN_UP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEAN_UP, before)
    return spark.read.schema(frame.schema).parquet(path)
