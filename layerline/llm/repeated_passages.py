"""Passages that a document shares with another one, exactly or with small edits.

1. Seeds: runs of eight words, of which the lowest hash in every 16 neighbouring runs is
   kept, so any 23 words that two documents share word for word give both the same seed.
2. Each seed is joined to its first and last holder (the documents with the lowest and the
   highest key), never to all: matches grow with the text, however often a passage occurs.
3. Chaining: matches with the same other document that follow each other in both texts are
   strung together; a Fenwick tree over places in the other text gives each match its best
   predecessor, with a cost for the words skipped on either side.
4. Whole windows: two holders a seed miss passages whose parts also occur elsewhere. So every
   run of ``PASSAGE_WORDS`` words whose seeds all have several holders is hashed too and
   joined to the document with the lowest key that holds the same run. All exact repeats are
   found this way; steps 1 to 3 add those with edits.
5. Alignment: chains of enough words are compared word by word and extended both ways, past
   replaced, missing and added words, until the texts part. Only the blocks of the other text
   that a chain needs are joined to it.
6. The rest: where a document has seeds with more than two holders outside the passages found
   so far, the words around two such seeds are compared with those around the same seeds in
   every document of a lower key. Only the passage that begins first and the one that ends last
   are kept: both hold the seeds, so together they cover what any of the holders covers. Thus no
   holder is left out, while rows grow with the text and not with the pairs of holders.

The first holder appears as the other document only, and it keeps its passage when passages
are cut. Documents shorter than a passage, null texts and repeats within one document
give nothing. A row that repeats an earlier row exactly is the same document, not a repeat of
its text.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from layerline.llm.words import Words, mix, stored, text_groups, words_of

SEED_WORDS = 8
WINDOW_STEPS = 4
SKIP_COST = 0.1
CHAIN_WORDS = 20
PASSAGE_WORDS = 50
LEAST_EQUAL = 0.8
BLOCK_WORDS = 64
RESUME_WORDS, RESUME_WITHIN = 3, 12
PAIR_WORDS = 40
AROUND_WORDS = 64
HOLDERS_AT_ONCE = 8192
COMPARED_AT_ONCE = 1 << 14

_WINDOW = 1 << WINDOW_STEPS


def _sliding(values: np.ndarray, choose, steps: int = WINDOW_STEPS) -> np.ndarray:
    for step in range(steps):
        values = choose(values[: -(1 << step)], values[1 << step :])
    return values


def _joined(values: np.ndarray, offsets: Iterable[int], count: int) -> np.ndarray:
    """A hash for each of ``count`` places, of the values at these offsets from it."""
    total, factor = np.zeros(count, np.uint64), 1
    for k in offsets:
        total += values[k : k + count] * np.uint64(factor)
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
    return mix(total)


def _seeds(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place of the seeds of texts that can hold a passage."""
    n = len(words.hashes)
    counts = np.diff(words.first)
    if counts.max(initial=0) < PASSAGE_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = _joined(words.hashes, range(SEED_WORDS), n - SEED_WORDS + 1)
    text = np.repeat(np.arange(len(counts)), counts)
    lowest = _sliding(runs, np.minimum)
    crossing = text[: len(lowest)] != text[_WINDOW + SEED_WORDS - 2 :][: len(lowest)]
    lowest[crossing] = 0
    around = np.concatenate([np.zeros(_WINDOW - 1, np.uint64), lowest, np.zeros(_WINDOW - 1, np.uint64)])
    chosen = np.flatnonzero(runs == _sliding(around, np.maximum))
    chosen = chosen[counts[text[chosen]] >= PASSAGE_WORDS]
    return runs[chosen], text[chosen], chosen - words.first[text[chosen]]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


_SEED = StructType([StructField("seeds", ArrayType(LongType(), False)), StructField("places", ArrayType(IntegerType(), False))])


@arrow_udf(_SEED)
def text_seeds(texts: pa.Array) -> pa.Array:
    seeds, places, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for group in text_groups(texts):
        values, text, place = _seeds(words_of(group))
        seeds.append(values.view(np.int64))
        places.append(place.astype(np.int32))
        counts.append(np.bincount(text, minlength=len(group.bounds) - 1))
    count = np.concatenate(counts)
    return pa.StructArray.from_arrays([_lists(np.concatenate(seeds), count), _lists(np.concatenate(places), count)], ["seeds", "places"])


def _windows(hashes: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of a text's runs of ``PASSAGE_WORDS`` words that another text may hold:
    all seeds that depend on nothing but the run's own words are among the shared ones."""
    count = len(hashes) - PASSAGE_WORDS + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = _joined(hashes, range(SEED_WORDS), len(hashes) - SEED_WORDS + 1)
    alone = np.concatenate([[0], np.cumsum(~np.isin(_sliding(runs, np.minimum), shared))])
    places = np.flatnonzero(alone[-count:] == alone[:count])
    last = PASSAGE_WORDS - SEED_WORDS
    return _joined(runs, [*range(0, last, SEED_WORDS), last], count)[places], places


_PAIR = StructType([*_SEED.fields, StructField("gaps", ArrayType(IntegerType(), False))])


def _seed_pairs(hashes: np.ndarray, shared: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """A text's pairs of shared seeds that make a chain, one or both of them crowded: hash and
    place, and the words from the first seed to the second.
    Of a pair that comes again at once, as in texts that repeat themselves, the first is given.
    The same seed twice must lie as far apart as in a whole passage of nothing else."""
    runs = _joined(hashes, range(SEED_WORDS), max(len(hashes) - SEED_WORDS + 1, 0))
    at = np.flatnonzero(np.isin(runs, shared))
    seeds, often = runs[at], np.isin(runs[at], crowded)
    pairs, places, gaps = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, len(at) if often.any() else 1):
        gap = at[step:] - at[:-step]
        if gap.min() > PAIR_WORDS:
            break
        least = np.where(seeds[step:] == seeds[:-step], int(LEAST_EQUAL * PASSAGE_WORDS), CHAIN_WORDS) - SEED_WORDS
        taken = np.flatnonzero((gap >= least) & (gap <= PAIR_WORDS) & (often[step:] | often[:-step]))
        pairs.append(mix(seeds[taken] * np.uint64(3) + seeds[taken + step]))
        places.append(at[taken])
        gaps.append(gap[taken])
    pair, place, gap = np.concatenate(pairs), np.concatenate(places), np.concatenate(gaps)
    order = np.lexsort((place, pair))
    pair, place, gap = pair[order], place[order], gap[order]
    again = np.concatenate([[False], pair[1:] == pair[:-1]])[: len(pair)]
    apart = ~again | (np.diff(place, prepend=0) > PAIR_WORDS)
    return pair[apart].view(np.int64), place[apart].astype(np.int32), gap[apart].astype(np.int32)


@arrow_udf(_PAIR)
def crowded_pairs(texts: pa.Array, shared: pa.Array, crowded: pa.Array) -> pa.Array:
    """The seed pairs of each text, given the seeds it shares with others and the crowded ones."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32))]
    for group in text_groups(texts):
        words = words_of(group)
        for k in range(len(group.bounds) - 1):
            known = (column[group.row + k].values.to_numpy().view(np.uint64) for column in (shared, crowded))
            found.append(_seed_pairs(words.hashes[words.first[k] : words.first[k + 1]], *known))
    counts = [len(pairs[0]) for pairs in found[1:]]
    return pa.StructArray.from_arrays([_lists(np.concatenate(column), counts) for column in zip(*found)], _PAIR.names)


@arrow_udf(_SEED)
def shared_windows(texts: pa.Array, shared: pa.Array) -> pa.Array:
    """The windows of each text, given the seeds that it shares with others."""
    seeds, places, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [0]
    for group in text_groups(texts):
        words = words_of(group)
        for k in range(len(group.bounds) - 1):
            own = shared[group.row + k].values.to_numpy().view(np.uint64)
            values, place = _windows(words.hashes[words.first[k] : words.first[k + 1]], own)
            seeds.append(values.view(np.int64))
            places.append(place.astype(np.int32))
            counts.append(len(place))
    return pa.StructArray.from_arrays([_lists(np.concatenate(seeds), counts[1:]), _lists(np.concatenate(places), counts[1:])], ["seeds", "places"])


@arrow_udf(ArrayType(IntegerType(), False))
def word_numbers(texts: pa.Array) -> pa.Array:
    """A 32-bit hash for every word, for comparing texts that are known to be alike."""
    numbers, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for group in text_groups(texts):
        words = words_of(group)
        numbers.append((words.hashes >> np.uint64(32)).astype(np.uint32).view(np.int32))
        counts.append(np.diff(words.first))
    return _lists(np.concatenate(numbers), np.concatenate(counts))


def chain_matches(places: np.ndarray, others: np.ndarray, least: int = 0) -> list[tuple[int, int, int, int]]:
    """Chains of matches (place here, place in the other text), as the two spans they cover.

    A match is worth its words and every skipped word on either side costs ``SKIP_COST``. As
    that cost is a difference of sums of places, the best predecessor is a maximum over the
    lower places of the other text, which the Fenwick tree keeps. The cost leaves a gain at
    the greatest distance of neighbouring seeds. Chains under ``least`` words are left out; the
    others are given in parts where they skip more words than an alignment may pass.
    """
    order = np.lexsort((-others, places))
    places, others = places[order].tolist(), others[order].tolist()
    rank = {place: k for k, place in enumerate(sorted(set(others)), 1)}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(rank) + 1)
    scores, before = [], []
    for k, (place, other) in enumerate(zip(places, others)):
        best, at = (float("-inf"), -1), rank[other] - 1
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gained = best[0] - SKIP_COST * (place + other)
        scores.append(SEED_WORDS + max(gained, 0.0))
        before.append(best[1] if gained > 0 else -1)
        entry, at = (scores[k] + SKIP_COST * (place + other), k), rank[other]
        while at < len(tree):
            tree[at] = max(tree[at], entry)
            at += at & -at
    chains, used = [], [False] * len(places)
    for end in sorted(range(len(places)), key=scores.__getitem__, reverse=True):
        k = begin = last = end
        if used[end]:
            continue
        parts = []
        while k >= 0 and not used[k]:
            if max(places[begin] - places[k], others[begin] - others[k]) > _WINDOW + RESUME_WITHIN:
                parts.append((begin, last))
                last = k
            used[k], begin, k = True, k, before[k]
        parts.append((begin, last))
        if places[end] + SEED_WORDS - places[begin] >= least:
            chains += [(places[a], places[b] + SEED_WORDS, others[a], others[b] + SEED_WORDS) for a, b in parts]
    return chains


_SPAN_FIELDS = ("other", "start", "end", "other_start", "other_end")
_CHAINS = ArrayType(StructType([StructField(f, LongType()) for f in _SPAN_FIELDS]))


@arrow_udf(_CHAINS)
def chains_of(documents: pa.Array) -> pa.Array:
    """Long enough chains of each document's matches (other, place, other_place)."""
    out = []
    for document in documents:
        matches = document.values
        other, place, other_place = (matches.field(f).to_numpy() for f in ("other", "place", "other_place"))
        order = np.argsort(other, kind="stable")
        found = []
        for part in np.split(order, np.flatnonzero(np.diff(other[order])) + 1):
            if len(part) and np.ptp(place[part]) + SEED_WORDS >= CHAIN_WORDS:
                spans = chain_matches(place[part], other_place[part], CHAIN_WORDS)
                found += [dict(zip(_SPAN_FIELDS, (int(other[part[0]]), *span))) for span in spans]
        out.append(found)
    return pa.array(out, pa.list_(pa.struct([(f, pa.int64()) for f in _SPAN_FIELDS])))


def window_spans(other: np.ndarray, places: np.ndarray, others: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Equal spans (other text, span here, span there) that cover all matching windows.

    Windows that follow each other in both texts are one span. A span whose words its two
    neighbours cover is left out, so texts that repeat themselves have few.
    """
    order = np.argsort(places)
    other, places, others = other[order], places[order], others[order]
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(places) != 1) | (np.diff(others) != 1) | (np.diff(other) != 0)]))
    ends = np.append(begins[1:], len(places)) - 1
    spans: list[tuple[int, int, int, int, int]] = []
    for span in zip(*(column.tolist() for column in (other[begins], places[begins], places[ends] + PASSAGE_WORDS, others[begins], others[ends] + PASSAGE_WORDS))):
        while len(spans) > 1 and span[1] <= spans[-2][2]:
            spans.pop()
        spans.append(span)
    return spans


@arrow_udf(_CHAINS)
def window_chains(documents: pa.Array) -> pa.Array:
    """Spans of each document's window matches (other, place, other_place)."""
    out = []
    for document in documents:
        columns = (document.values.field(f).to_numpy() for f in ("other", "place", "other_place"))
        out.append([dict(zip(_SPAN_FIELDS, span)) for span in window_spans(*columns)])
    return pa.array(out, pa.list_(pa.struct([(f, pa.int64()) for f in _SPAN_FIELDS])))


def follow(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """How far two word sequences run alike from their beginning: words of each, equal words.

    Where they differ, a few words may be replaced, missing or added if then some words agree.
    """
    i = j = equal = 0
    while True:
        n = min(len(a) - i, len(b) - j)
        differs = a[i : i + n] != b[j : j + n]
        same = int(differs.argmax()) if differs.any() else n
        i, j, equal = i + same, j + same, equal + same
        steps = ((total - k, k) for total in range(1, RESUME_WITHIN + 1) for k in sorted(range(total + 1), key=lambda k: abs(total - 2 * k)))
        left, right = a[i : i + RESUME_WITHIN + RESUME_WORDS].tolist(), b[j : j + RESUME_WITHIN + RESUME_WORDS].tolist()
        for di, dj in steps:
            words = left[di : di + RESUME_WORDS]
            if len(words) == RESUME_WORDS and words == right[dj : dj + RESUME_WORDS]:
                i, j = i + di, j + dj
                break
        else:
            return i, j, equal


_PASSAGE_FIELDS = ("start", "end", "other", "other_start", "other_end", "equal_words")
_PASSAGES = ArrayType(StructType([StructField(f, LongType()) for f in _PASSAGE_FIELDS]))


def align(words: np.ndarray, chain: dict, blocks: dict[int, np.ndarray]) -> dict:
    """The passage around a chain, from its first seed outward in both directions; the chain
    itself if its words are equal and those around it are too different."""
    low = chain["other_start"] // BLOCK_WORDS
    while low - 1 in blocks:
        low -= 1
    high = low
    while high in blocks:
        high += 1
    other = np.concatenate([blocks[k] for k in range(low, high)])
    start, at = chain["start"], chain["other_start"] - low * BLOCK_WORDS
    ahead, other_ahead, equal = follow(words[start:], other[at:])
    back, other_back, equal_back = follow(words[:start][::-1], other[:at][::-1])
    spans = (start - back, start + ahead, chain["other"], chain["other_start"] - other_back, chain["other_start"] + other_ahead, equal + equal_back)
    length = chain["end"] - start
    if equal + equal_back < LEAST_EQUAL * (back + ahead) and np.array_equal(words[start : chain["end"]], other[at : at + length]):
        spans = (start, chain["end"], chain["other"], chain["other_start"], chain["other_start"] + length, length)
    return dict(zip(_PASSAGE_FIELDS, map(int, spans)))


@arrow_udf(_PASSAGES)
def aligned(documents: pa.Array) -> pa.Array:
    """Passages of each document (key, words, and chains with the other text's blocks)."""
    out = []
    for document in documents:
        words, parts = document["words"].values.to_numpy(), document["parts"].values
        chains: dict[tuple, dict[int, np.ndarray]] = {}
        for chain, block, other_words in zip(parts.field("chain").to_pylist(), parts.field("block").to_pylist(), parts.field("words")):
            chains.setdefault(tuple(chain[f] for f in _SPAN_FIELDS), {})[block] = other_words.values.to_numpy()
        found: list[dict] = []
        # Only a document with a lower key makes this one lose its copy, so no other may stand in for it.
        key = document["key"].as_py()
        for spans, blocks in sorted(chains.items(), key=lambda item: (item[0][0] > key, item[0][1] - item[0][2], item[0])):
            chain = dict(zip(_SPAN_FIELDS, spans))
            if any(p["other"] < key and p["start"] <= chain["start"] and chain["end"] <= p["end"] for p in found):
                continue
            passage = align(words, chain, blocks)
            length = passage["end"] - passage["start"]
            if length >= PASSAGE_WORDS and passage["equal_words"] >= LEAST_EQUAL * length:
                found.append(passage)
        out.append(found)
    return pa.array(out, pa.list_(pa.struct([(f, pa.int64()) for f in _PASSAGE_FIELDS])))


def follow_all(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``follow`` for each row of two tables of words, as three rows of numbers; and the same up
    to the last place where enough of the words before it are equal.

    Behind the end of a text the two tables must hold different numbers.
    """
    width = a.shape[1]
    i, j, equal = counts = np.zeros((3, len(a)), np.int64)
    alike_enough = counts.copy()
    a, b = (np.pad(words, ((0, 0), (0, RESUME_WITHIN + RESUME_WORDS)), constant_values=end) for words, end in ((a, -1), (b, -2)))
    steps = np.array([(total - k, k) for total in range(1, RESUME_WITHIN + 1) for k in sorted(range(total + 1), key=lambda k: abs(total - 2 * k))])
    going, places = np.arange(len(a)), np.arange(RESUME_WITHIN + RESUME_WORDS)
    while len(going):
        running = going
        while len(running):
            agree = a[running[:, None], i[running, None] + places] == b[running[:, None], j[running, None] + places]
            same = np.where(agree.all(1), len(places), agree.argmin(1))
            counts[:, running] += same
            running = running[(same == len(places)) & (np.maximum(i[running], j[running]) < width)]
        enough = going[equal[going] >= LEAST_EQUAL * i[going]]
        alike_enough[:, enough] = counts[:, enough]
        going = going[np.maximum(i[going], j[going]) < width]
        left, right = a[going[:, None], i[going, None] + places], b[going[:, None], j[going, None] + places]
        resumed = np.ones((len(going), len(steps)), bool)
        for k in range(RESUME_WORDS):
            resumed &= left[:, steps[:, 0] + k] == right[:, steps[:, 1] + k]
        found = resumed.any(1)
        going, step = going[found], steps[resumed.argmax(1)[found]]
        i[going] += step[:, 0]
        j[going] += step[:, 1]
        going = going[np.maximum(i[going], j[going]) < width]
    return counts, alike_enough


_FURTHEST = ArrayType(StructType([StructField("key", LongType()), *_PASSAGES.elementType.fields]))


@arrow_udf(_FURTHEST)
def furthest_passages(groups: pa.Array) -> pa.Array:
    """For each later document of a group that holds the same pair of seeds: of its passages
    around the pair shared with earlier ones, that which begins first and that which ends last."""
    rows = groups.flatten()
    group = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy())
    key, place, gap, before = (rows.field(f).to_numpy() for f in ("key", "place", "gap", "before"))
    later = rows.field("later").to_numpy(zero_copy_only=False)
    around = rows.field("around")
    words, first = around.values.to_numpy(), around.offsets.to_numpy().astype(np.int64)
    ahead, behind = np.arange(PAIR_WORDS + SEED_WORDS + AROUND_WORDS), -1 - np.arange(AROUND_WORDS)

    def side(of: np.ndarray, steps: np.ndarray, end: int) -> np.ndarray:
        at = (first[of] + before[of])[:, None] + steps
        within = (at >= first[of, None]) & (at < first[of + 1, None])
        return np.where(within, words[np.where(within, at, 0)].astype(np.int64) & 0xFFFFFFFF, end)

    order = np.lexsort((~later, key, group))
    earlier = order[~later[order]]
    lower = np.cumsum(~later[order])[later[order]]
    documents = order[later[order]]
    begin = np.searchsorted(group[earlier], group[documents])
    counts = lower - begin
    total = np.concatenate([[0], np.cumsum(counts)])
    passages, at = [np.zeros((0, 8), np.int64)], 0
    while at < len(documents):
        to = max(int(np.searchsorted(total, total[at] + COMPARED_AT_ONCE, "right")) - 1, at + 1)
        here = np.repeat(np.arange(at, to), counts[at:to])
        there = earlier[begin[here] + np.arange(len(here)) - (total[here] - total[at])]
        here = documents[here]
        near = np.abs(gap[here] - gap[there]) <= RESUME_WITHIN
        here, there, at = here[near], there[near], to
        forth, forth_alike = follow_all(side(here, ahead, -1), side(there, ahead, -2))
        back, back_alike = follow_all(side(here, behind, -1), side(there, behind, -2))
        whole = forth[2] + back[2] >= LEAST_EQUAL * (forth[0] + back[0])
        after, other_after, equal = np.where(whole, forth, forth_alike)
        before_it, other_before, equal_before = np.where(whole, back, back_alike)
        length, equal = after + before_it, equal + equal_before
        good = np.flatnonzero(length >= PASSAGE_WORDS)
        for reach in (after, before_it):
            best = good[np.lexsort((key[there[good]], -length[good], -reach[good], here[good]))]
            best = best[np.diff(here[best], prepend=-1) != 0]
            a, b = here[best], there[best]
            passages.append(np.stack([group[a], key[a], place[a] - before_it[best], place[a] + after[best], key[b], place[b] - other_before[best], place[b] + other_after[best], equal[best]], 1))
    found = np.unique(np.concatenate(passages), axis=0)
    pairs = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(1, 8)], ["key", *_PASSAGE_FIELDS])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(found[:, 0], np.arange(len(groups) + 1)), pa.int32()), pairs)


def document_key() -> Column:
    """A number for a document's id and text, as ids may repeat."""
    return F.xxhash64("doc_id", "text")


def repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``passages`` of the documents that repeat another's passages;
    places count words from 0, and ``other`` is the key of the other document."""
    keyed = docs.select("doc_id", "text", document_key().alias("key"))
    seeds = keyed.select("key", text_seeds("text").alias("s")).select("key", F.explode(F.arrays_zip("s.seeds", "s.places")).alias("s"))
    seeds = stored(spark, seeds.select(F.col("s.seeds").alias("seed"), "key", F.col("s.places").alias("place")), "seeds")
    crowded = (F.count(F.lit(1)) > 2).alias("crowded")
    holders = seeds.groupBy("seed").agg(crowded, *(F.struct(f("key").alias("other"), by("place", "key").alias("other_place")).alias(name) for name, f, by in (("first", F.min, F.min_by), ("last", F.max, F.max_by))))
    # Written first, as Spark splits a crowded seed only where both sides come from plain exchanges.
    holders = stored(spark, holders.where("first.other < last.other"), "seed-holders")
    partners = F.when(F.col("key") == F.col("first.other"), F.array(F.lit(None))).when(F.col("key") == F.col("last.other"), F.array("first")).otherwise(F.array("first", "last"))
    matches = seeds.join(holders, "seed").select("key", "seed", "crowded", "place", F.explode(partners).alias("partner"))
    match = F.when(F.col("partner").isNotNull(), F.struct("partner.other", "place", "partner.other_place"))
    sharing = matches.groupBy("key").agg(F.collect_list(match).alias("matches"), F.collect_set("seed").alias("shared"), F.collect_set(F.when(F.col("crowded"), F.col("seed"))).alias("crowded"))
    sharing = stored(spark, sharing.select("key", chains_of("matches").alias("chains"), "shared", "crowded"), "sharing")

    numbers = keyed.join(sharing.select("key", "shared", "crowded"), "key").dropDuplicates(["key"])
    numbers = stored(spark, numbers.select("key", "doc_id", word_numbers("text").alias("words"), shared_windows("text", "shared").alias("w"), crowded_pairs("text", "shared", "crowded").alias("p")), "passage-words")
    windows = numbers.select("key", F.explode(F.arrays_zip("w.seeds", "w.places")).alias("w")).select(F.col("w.seeds").alias("window"), "key", F.col("w.places").alias("place"))
    lowest = windows.groupBy("window").agg(F.min("key").alias("other"), F.max("key").alias("_last"), F.min_by("place", "key").alias("other_place"))
    lowest = stored(spark, lowest.where("other < _last").drop("_last"), "window-holders")
    equal = windows.join(lowest, "window").where("key <> other").groupBy("key").agg(F.collect_list(F.struct("other", "place", "other_place")).alias("matches"))
    chains = sharing.select("key", F.explode("chains").alias("chain")).union(equal.select("key", F.explode(window_chains("matches"))))
    chains = stored(spark, chains, "chains")

    found = stored(spark, passages_at(numbers, chains), "first-passages")
    # What the nearby words show is kept as it is, and also followed on through the whole texts.
    rest = stored(spark, passages_outside(spark, numbers, found), "other-passages")
    longer = passages_at(numbers, rest.select("key", F.struct(*(f"passage.{f}" for f in _SPAN_FIELDS)).alias("chain")))
    found = found.union(longer).union(rest.join(numbers.select("key", "doc_id"), "key").select("key", "doc_id", F.array("passage")))
    return found.groupBy("key", "doc_id").agg(F.array_distinct(F.flatten(F.collect_list("passages"))).alias("passages"))


def passages_outside(spark: SparkSession, numbers: DataFrame, found: DataFrame) -> DataFrame:
    """``key`` and ``passage`` where documents repeat others of a lower key outside the passages
    already found, as far as the words around each pair of seeds show it."""
    spans = later_copies(found.select("key", F.explode("passages").alias("p")).select("key", "p.*"))
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    pair = F.explode(F.arrays_zip("p.seeds", "p.places", "p.gaps")).alias("pair")
    inside = F.exists("spans", lambda span: (span.start <= F.col("place")) & (F.col("place") + F.col("gap") + SEED_WORDS <= span.end))
    held = numbers.select("key", "p").join(spans, "key", "left").select("key", "spans", pair)
    held = held.select("key", "spans", F.col("pair.seeds").alias("seeds"), F.col("pair.places").alias("place"), F.col("pair.gaps").alias("gap"))
    held = stored(spark, held.select("key", "seeds", "place", "gap", (~F.coalesce(inside, F.lit(False))).alias("left")), "seed-pairs")

    holders = held.groupBy("seeds").agg(F.min("key").alias("lowest"), F.max(F.when(F.col("left"), F.col("key"))).alias("highest"), F.ceil(F.count(F.lit(1)) / HOLDERS_AT_ONCE).alias("parts"))
    holders = stored(spark, holders.where("lowest < highest"), "pair-holders")
    later, earlier = F.col("left") & (F.col("key") > F.col("lowest")), F.col("key") < F.col("highest")
    compared = held.join(holders, "seeds").select("key", F.struct("seeds", "place", "gap", "parts", later.alias("later"), earlier.alias("earlier")).alias("at")).where("at.later or at.earlier")

    # Crowded pairs are dealt into parts, and each part of the later documents meets each of the earlier ones.
    part, parts = F.pmod(F.xxhash64("key", "at.place"), "at.parts"), F.sequence(F.lit(0).cast("long"), F.col("at.parts") - 1)
    tiles = F.concat(
        F.when(F.col("at.later"), F.transform(parts, lambda other: F.struct(F.lit(True).alias("later"), part.alias("row"), other.alias("column")))).otherwise(F.array()),
        F.when(F.col("at.earlier"), F.transform(parts, lambda other: F.struct(F.lit(False).alias("later"), other.alias("row"), part.alias("column")))).otherwise(F.array()),
    )
    before = F.least("at.place", F.lit(AROUND_WORDS))
    around = F.slice("words", F.col("at.place") - before + 1, before + PAIR_WORDS + SEED_WORDS + AROUND_WORDS)
    compared = compared.groupBy("key").agg(F.collect_list("at").alias("at")).join(numbers.select("key", "words"), "key").select("key", "words", F.explode("at").alias("at"))
    compared = compared.select("key", "at.seeds", "at.place", "at.gap", before.alias("before"), around.alias("around"), F.explode(tiles).alias("tile"))
    together = compared.groupBy("seeds", "tile.row", "tile.column").agg(F.collect_list(F.struct("key", "place", "gap", "before", "around", "tile.later")).alias("holders"))
    passages = together.select(F.explode(furthest_passages("holders")).alias("p")).distinct()
    return passages.select("p.key", F.struct(*(f"p.{f}" for f in _PASSAGE_FIELDS)).alias("passage"))


def passages_at(numbers: DataFrame, chains: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``passages`` around the chains."""
    numbers = numbers.select("key", "doc_id", "words")
    last_block = F.floor((F.size("words") - 1) / BLOCK_WORDS)
    blocks = numbers.join(chains.select(F.col("chain.other").alias("key")).distinct(), "key").select(
        F.col("key").alias("other"),
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), last_block), lambda b: F.struct(b.alias("block"), F.slice("words", (b * BLOCK_WORDS + 1).cast("int"), BLOCK_WORDS).alias("words")))).alias("b"),
    ).select("other", "b.block", "b.words")
    first_needed = F.greatest(F.floor(F.col("chain.other_start") / BLOCK_WORDS) - 1, F.lit(0))
    needed = chains.select("key", "chain", F.col("chain.other").alias("other"), F.explode(F.sequence(first_needed, F.floor(F.col("chain.other_end") / BLOCK_WORDS) + 1)).alias("block"))
    parts = needed.join(blocks, ["other", "block"]).groupBy("key").agg(F.collect_list(F.struct("chain", "block", "words")).alias("parts"))
    return (
        parts.join(numbers, "key")
        .select("key", "doc_id", aligned(F.struct("key", "words", "parts")).alias("passages"))
        .where(F.size("passages") > 0)
    )


def later_copies(found: DataFrame) -> DataFrame:
    """``key``, ``start`` and ``end`` of the higher key's copy of each passage."""
    return found.where("other < key").select("key", "start", "end").union(found.where("other > key").select("other", "other_start", "other_end")).distinct()


@arrow_udf(StringType())
def without_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Texts without the words of their passages; the rest stays as it is."""
    out = []
    for text, spans in zip(texts, passages):
        if not spans.is_valid or not len(spans) or not text.is_valid:
            out.append(text.as_py())
            continue
        group = next(text_groups(pa.array([text.as_py()], pa.string())))
        words, data, at, kept = words_of(group), group.data.tobytes(), 0, []
        for start, end in sorted((span["start"], span["end"]) for span in spans.as_py()):
            kept.append(data[at : max(at, words.starts[start])])
            at = max(at, words.ends[end - 1])
        out.append((b"".join(kept) + data[at:]).decode())
    return pa.array(out, pa.string())


def cut_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` whose texts keep of each shared passage only the first holder's copy."""
    found = stored(spark, repeated_passages(spark, docs).select("key", F.explode("passages").alias("p")).select("key", "p.*"), "passages")
    spans = later_copies(found).groupBy(F.col("key").alias("_found")).agg(F.collect_list(F.struct("start", "end")).alias("passages"))
    keyed = docs.withColumn("_key", document_key()).join(spans.withColumnRenamed("passages", "_passages"), F.col("_key") == F.col("_found"), "left")
    return keyed.withColumn("text", without_passages("text", "_passages")).select(*docs.columns)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per passage that a document repeats from another document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = stored(spark, repeated_passages(spark, docs), "passages").select("doc_id", F.explode("passages").alias("p"))
    ids = docs.select(document_key().alias("other"), F.col("doc_id").alias("other_doc_id")).dropDuplicates(["other"])
    rows = found.select("doc_id", F.col("p.start").alias("first_word"), (F.col("p.end") - F.col("p.start")).alias("n_words"), "p.equal_words", "p.other", F.col("p.other_start").alias("other_first_word"))
    return rows.join(ids, "other").select("doc_id", "first_word", "n_words", "equal_words", "other_doc_id", "other_first_word")
