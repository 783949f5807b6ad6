"""Which tokens of two tokenizers stand for the same text, and how often over a whole corpus.

Both tokenizers encode every whole text. Where a token of each begins with a space at the same
byte, the text is cut; what lies between two cuts is a window, given by the token ids of both
sides. Windows are mostly single words and recur all the time, so each pair of id sequences is
aligned once and then remembered: tokens are linked where they end at the same byte.

Links are then counted over all texts, and every text learns how well its links agree with the
corpus. Frequent pairs of ids, of which there can only be few, are joined without moving the
texts' links; the others are dealt by pair.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
import uuid
from array import array
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from layerline.llm.byte_pairs import SPLIT_PATTERN
from layerline.llm.hot_keys import join_by_key
from layerline.llm.words import stored

#: Windows that are remembered at once, and the most tokens in one.
MAX_WINDOWS, LONGEST_WINDOW = 300_000, 40
SPACE = 0x20

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def byte_level_tokens(tokenizer: dict) -> dict[bytes, int]:
    """Byte strings and ids of a byte-level BPE vocabulary, whose entries write every byte as one
    printable character: itself if it is one, else the next free one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    added = {token["content"] for token in tokenizer["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, entry)): number for entry, number in tokenizer["model"]["vocab"].items() if entry not in added}


def piece_bytes(piece: str) -> bytes:
    """The bytes for which a piece stands."""
    one_byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes.fromhex(one_byte[1]) if one_byte else piece.replace("▁", " ").encode()


def _by_id(tokens: dict[int, bytes]) -> list[bytes]:
    return [tokens.get(number, b"") for number in range(max(tokens, default=-1) + 1)]


class Windows(dict):
    """Groups and links of each window met so far: the groups written out, and the bytes of the
    linked pairs of ids as numbers (id of the second side times 2**32, plus id of the first)."""

    def __init__(self, a_tokens: Sequence[bytes], b_tokens: Sequence[bytes]):
        super().__init__()
        self.a_sizes, self.b_sizes = list(map(len, a_tokens)), list(map(len, b_tokens))

    def __missing__(self, window: tuple[tuple[int, ...], tuple[int, ...]]) -> tuple[str, bytes]:
        a, b = window
        b_ends = {end: count for count, end in enumerate(accumulate(map(self.b_sizes.__getitem__, b)), 1)}
        groups, pairs, i, j = [], [], 0, 0
        for k, end in enumerate(accumulate(map(self.a_sizes.__getitem__, a)), 1):
            m = b_ends.get(end)
            if m is not None:
                groups.append(f"{a[i]}|{b[j]}" if k - i == m - j == 1 else f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
                pairs.append(b[m - 1] << 32 | a[k - 1])
                i, j = k, m
        found = ";".join(groups), array("q", pairs).tobytes()
        if len(a) + len(b) <= LONGEST_WINDOW:
            if len(self) >= MAX_WINDOWS:
                self.clear()
            self[window] = found
        return found


class TokenAligner:
    """Aligns a byte-level BPE vocabulary (its JSON text) with a piece model (its bytes)."""

    def __init__(self, byte_level: str, piece_model: bytes):
        ranks = byte_level_tokens(json.loads(byte_level))
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        a_tokens = _by_id({number: token for token, number in ranks.items()})
        self.b_tokens = [piece_bytes(self.b.id_to_piece(k)) for k in range(self.b.vocab_size())]
        self.windows = Windows(a_tokens, self.b_tokens)
        self.a_sizes, self.b_sizes = (np.array(list(map(len, tokens)), np.int64) for tokens in (a_tokens, self.b_tokens))
        self.a_spaced, self.b_spaced = (np.array([token[:1] == b" " for token in tokens]) for tokens in (a_tokens, self.b_tokens))

    def align(self, text: str) -> tuple[int, int, list[tuple[str, bytes]]]:
        """Number of tokens of each side, and the windows' groups and links; all are empty where
        the pieces don't give the text back."""
        b = self.b.encode(text, num_threads=1) if text else []
        if not b or b"".join(map(self.b_tokens.__getitem__, b)) != b" " + text.encode():
            return 0, 0, []
        a = self.a.encode_ordinary(" " + text)
        a_ids, b_ids = np.array(a), np.array(b)
        a_at, b_at = np.flatnonzero(self.a_spaced[a_ids]), np.flatnonzero(self.b_spaced[b_ids])
        a_begins = (np.cumsum(self.a_sizes[a_ids]) - self.a_sizes[a_ids])[a_at]
        b_begins = (np.cumsum(self.b_sizes[b_ids]) - self.b_sizes[b_ids])[b_at]
        same = np.searchsorted(b_begins, a_begins)
        shared = b_begins[np.minimum(same, len(b_begins) - 1)] == a_begins
        a_cuts, b_cuts = [*a_at[shared].tolist(), len(a)], [*b_at[same[shared]].tolist(), len(b)]
        a, b = tuple(a), tuple(b)
        # The first cut is at 0: both sides begin with the space before the text.
        parts = [self.windows[a[i:k], b[j:m]] for i, k, j, m in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])]
        return len(a), len(b), parts


class SharedAligner:
    """An aligner whose files are sent to every executor once and built once per Python worker."""

    _built: dict[str, TokenAligner] = {}

    def __init__(self, spark: SparkSession, byte_level_path: str, piece_model_path: str):
        with open(byte_level_path, encoding="utf-8") as a, open(piece_model_path, "rb") as b:
            self.files = spark.sparkContext.broadcast((a.read(), b.read()))
        self.key = uuid.uuid4().hex

    def get(self) -> TokenAligner:
        if self.key not in self._built:
            # The remembered windows hold no cycles, and searching them for some takes long.
            gc.set_threshold(500_000, 100, 1000)
            self._built.clear()
            self._built[self.key] = TokenAligner(*self.files.value)
        return self._built[self.key]


def _aligned_texts(aligner: TokenAligner, texts: pa.Array) -> pa.StructArray:
    counts, digests, pairs, times, bounds = [], [], array("q"), array("i"), [0]
    for text in texts:
        n_a, n_b, parts = aligner.align(text.as_py() or "")
        links = np.frombuffer(b"".join([found for _, found in parts]), np.int64)
        different, often = np.unique(links, return_counts=True)
        pairs.frombytes(different.tobytes())
        times.frombytes(often.astype(np.int32).tobytes())
        bounds.append(len(pairs))
        counts.append((n_a, n_b, len(links), len(links)))
        digests.append(hashlib.sha256(";".join([groups for groups, _ in parts]).encode()).hexdigest() if parts else "")
    columns = [pa.array(column, pa.int64()) for column in zip(*counts)] or [pa.array([], pa.int64())] * 4
    lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(v, kind))) for v, kind in ((pairs, np.int64), (times, np.int32))]
    return pa.StructArray.from_arrays([*columns, pa.array(digests, pa.string()), *lists], [field.split()[0] for field in ALIGNED.split(", ")])


def align_documents(docs: DataFrame, aligner: SharedAligner) -> DataFrame:
    """``docs`` with the counts and links of each whole text, as in ``ALIGNED``.

    ``pairs`` are the different linked pairs (second id times 2**32, plus first id) and ``times``
    how often each occurs. No token is empty, so each group ends in exactly one link. Null and
    empty texts, and those that the pieces don't give back, have no tokens.
    """

    @arrow_udf(ALIGNED)
    def aligned(texts: pa.Array) -> pa.Array:
        return _aligned_texts(aligner.get(), texts)

    names = [field.split()[0] for field in ALIGNED.split(", ")]
    found = docs.select(F.struct("*").alias("_row"), aligned("text").alias("_aligned"))
    return found.select("_row.*", *(F.col(f"_aligned.{name}").alias(name) for name in names))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For every linked pair of ids: ``links`` in all texts, ``texts`` that have it, and whether no
    other pair with the same second id has more links (``is_best``)."""
    pairs = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair"))
    counts = pairs.agg(F.sum("times").alias("links"), F.count(F.lit(1)).alias("texts")).withColumn("b", F.shiftright("pair", 32))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("pair", "links", "texts", (F.col("links") == F.col("most")).alias("is_best"))


def link_agreement(spark: SparkSession, docs: DataFrame, aligner: SharedAligner) -> DataFrame:
    """Counts and links of each row of ``docs`` (``doc_id``, ``text``), with ``n_best`` (links that are
    the commonest of their second id) and ``count_sum`` (the corpus-wide counts of all its links)."""
    aligned = align_documents(docs.select("doc_id", "text"), aligner).drop("text").withColumn("row", F.monotonically_increasing_id())
    aligned = stored(spark, aligned, "token-links")
    counts = stored(spark, pair_counts(aligned), "token-pairs")
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = join_by_key(links, counts, "pair", "texts").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("times")).alias("count_sum")
    )
    return aligned.join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"]).drop("row", "pairs", "times")


def document_token_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document.
    ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligner = SharedAligner(spark, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    found = link_agreement(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), aligner)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
