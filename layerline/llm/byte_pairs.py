"""Byte-pair encoding of texts to token ids and back, for vocabularies of ranked byte strings.

Encoding runs a finite-state transducer that is built while texts are read. Between two
tokens only the last token matters: a token may follow another exactly if encoding the two
together gives them back. So after any prefix there are a few ways to go on, each a last
token and the part of the next token read so far; this set is the transducer's state. Bytes
move it on, and tokens are put out as soon as every way left agrees on them, at most some
token lengths behind the byte being read. States and moves are kept, so each is worked out
once; when the table is full, further states last for the piece being read only.

Decoding joins the tokens' bytes and reads them as UTF-8 across token borders.
"""

from __future__ import annotations

import base64
import codecs
import gc
import itertools
import os
import re
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from layerline.llm.words import give_back_memory

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 100_000
#: Runs, and pieces of them, whose ids are remembered, and their greatest length.
MAX_KNOWN = 500_000
LONGEST_KNOWN = 64
DECODED_TOKENS = 1 << 16
NEVER = 1 << 62
_BYTES = [bytes([k]) for k in range(256)]

#: The characters that the split pattern takes as white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No piece spans two of these runs, so that whole runs can be remembered.
_RUNS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: The split pattern for a run of ASCII characters other than white space.
_PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ A-Za-z0-9]+")


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Byte strings and their ranks from lines of base64 text and number."""
    pairs = (line.split() for line in lines)
    return {base64.b64decode(pair[0]): int(pair[1]) for pair in pairs if pair}


class BytePairTransducer:
    """Encodes byte strings by ranked merges, reading each byte once."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.max_states = max_states
        beginnings = {token[:k] for token in ranks for k in range(1, len(token))}
        self.beginnings = {beginning: beginning for beginning in beginnings}  # so that states share them
        self.left_edges: dict[bytes, list] = {}
        self.right_edges: dict[bytes, list] = {}
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        # A way to go on: (last token, bytes read of the next one, tokens not yet put out).
        start = ((b"", b"", ()),)
        self.states: list[tuple] = [start]
        self.numbers: dict[tuple, int] = {start: 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def parts_of(self, token: bytes) -> list[bytes]:
        """The two parts whose merge gives the token; a single byte has none."""
        parts, ranks = [token[k : k + 1] for k in range(len(token))], self.ranks
        while len(parts) > 2:
            pairs = (ranks.get(parts[k] + parts[k + 1], NEVER) for k in range(len(parts) - 1))
            at = min(enumerate(pairs), key=lambda pair: pair[1])[0]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int, int]]:
        """What stands at the token's left (0) or right (-1) end while it is merged, latest
        first: the part, the rank at which it forms, and the rank at which it is merged on."""
        found, until, part = [], NEVER, token
        while True:
            formed = self.ranks[part] if len(part) > 1 else -1
            found.append((part, formed, until))
            if len(part) == 1:
                return found
            until, part = formed, self.parts_of(part)[side]

    def may_follow(self, last: bytes, token: bytes) -> bool:
        """Whether merging the two together leaves the border between them untouched."""
        if not last:
            return True
        known = self.follows.get((last, token))
        if known is not None:
            return known
        if len(self.follows) >= 2 * self.max_states:
            self.follows.clear()
            self.left_edges.clear()
            self.right_edges.clear()
        for text, side, edges in ((last, -1, self.right_edges), (token, 0, self.left_edges)):
            if text not in edges:
                edges[text] = self.edge(text, side)
        left, right, i, j, known = self.right_edges[last], self.left_edges[token], 0, 0, True
        while i < len(left) and j < len(right):
            (a, formed_a, until_a), (b, formed_b, until_b) = left[i], right[j]
            rank = self.ranks.get(a + b)
            if rank is not None and rank < until_a and rank <= until_b:
                known = False
                break
            if formed_a > formed_b:
                i += 1
            else:
                j += 1
        self.follows[last, token] = known
        return known

    def _step(self, ways: tuple, byte: int) -> tuple[tuple, tuple[int, ...]]:
        """The ways to go on after one more byte, and the tokens they now agree on."""
        letter, further, ended = _BYTES[byte], [], None
        beginnings, ranks = self.beginnings, self.ranks
        for last, begun, waiting in ways:
            token = begun + letter
            if ended is None and token in ranks and self.may_follow(last, token):
                ended = (*waiting, ranks[token])
                further.append((token, b"", ended))
            begun = beginnings.get(token)
            if begun is not None:
                further.append((last, begun, waiting))
        if ended is None:
            raise ValueError(f"no token of the vocabulary ends in byte {byte} here")
        sure = len(ended)
        for _, _, waiting in further:
            while waiting[:sure] != ended[:sure]:
                sure -= 1
        if sure:
            further = [(last, begun, waiting[sure:]) for last, begun, waiting in further]
        return tuple(further), ended[:sure]

    def _number(self, ways: tuple) -> int:
        """The state's number, or -1 for a new one when there is no room."""
        number = self.numbers.get(ways, -1)
        if number < 0 and len(self.states) < self.max_states:
            number = self.numbers[ways] = len(self.states)
            self.states.append(ways)
        return number

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        ids, state, ways = [], 0, self.states[0]
        for byte in piece:
            move = self.moves.get(state << 8 | byte) if state >= 0 else None
            if move is None:
                ways, out = self._step(self.states[state] if state >= 0 else ways, byte)
                before, state = state, self._number(ways)
                if before >= 0 and state >= 0 and len(self.moves) < 3 * self.max_states:
                    self.moves[before << 8 | byte] = (state, out)
            else:
                state, out = move
            if out:
                ids += out
        for _, begun, waiting in self.states[state] if state >= 0 else ways:
            if not begun:
                ids += waiting
        return ids


class BytePairCodec:
    """Text to token ids and back for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES, max_known: int = MAX_KNOWN):
        self.ranks, self.max_states, self.max_known = ranks, max_states, max_known
        tokens = [b""] * (max(ranks.values(), default=0) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_bounds = np.cumsum([0, *map(len, tokens)])

    @cached_property
    def known(self) -> _KnownRuns:
        """Built for the first text to encode; a worker that only decodes does without."""
        return _KnownRuns(BytePairTransducer(self.ranks, self.max_states), self.max_known)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, _RUNS.findall(text))), np.int32)

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text in parts; bytes of a character split between tokens are held back, and
        bytes that are no UTF-8 become the replacement character."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), DECODED_TOKENS):
            part = ids[at : at + DECODED_TOKENS]
            begins, sizes = self.token_bounds[part], self.token_bounds[part + 1] - self.token_bounds[part]
            written = np.cumsum(sizes)
            places = np.arange(written[-1]) + np.repeat(begins - written + sizes, sizes)
            yield reader.decode(self.token_bytes[places].tobytes())
        yield reader.decode(b"", final=True)


class _KnownRuns(dict):
    """Token ids (as bytes) of the runs and pieces met so far; begun anew when it grows too large."""

    def __init__(self, transducer: BytePairTransducer, max_known: int):
        super().__init__()
        self.max_known = max_known
        self.transducer = transducer
        self.pieces = regex.compile(SPLIT_PATTERN)

    def __missing__(self, run: str) -> bytes:
        pieces = (_PLAIN_PIECES if run.isascii() and not run.isspace() else self.pieces).findall(run)
        if len(pieces) == 1:
            ids = array("i", self.transducer.encode(run.encode())).tobytes()
        else:
            ids = b"".join(map(self.__getitem__, pieces))
        if len(run) <= LONGEST_KNOWN:
            if len(self) >= self.max_known:
                self.clear()
            self[run] = ids
        return ids


class Vocabulary:
    """A vocabulary sent to every executor once; its codec is built once per Python worker, or
    anew for each task by ``new_codec``.

    ``path`` names a file of base64 tokens and ranks, as the driver sees it. Smaller tables
    (``max_states``, ``max_known``) save memory in every Python worker and cost time; the ids
    are the same.
    """

    _built: dict[str, BytePairCodec] = {}

    def __init__(self, spark: SparkSession, path: str, max_states: int = MAX_STATES, max_known: int = MAX_KNOWN):
        with open(path, encoding="ascii") as lines:
            self.ranks = spark.sparkContext.broadcast(read_ranks(lines))
        self.sizes = (max_states, max_known)
        self.key = uuid.uuid4().hex

    def new_codec(self) -> BytePairCodec:
        # The codec's tables hold no cycles, and searching them for some takes long.
        gc.set_threshold(500_000, 100, 1000)
        return BytePairCodec(self.ranks.value, *self.sizes)

    def codec(self) -> BytePairCodec:
        if self.key not in self._built:
            self._built.clear()
            self._built[self.key] = self.new_codec()
        return self._built[self.key]


def _id_lists(codec: BytePairCodec, texts: pa.Array) -> pa.ListArray:
    ids, bounds = array("i"), [0]
    for text in texts:
        ids.frombytes(codec.encode(text.as_py() or "").tobytes())
        bounds.append(len(ids))
    give_back_memory()
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


def _texts_of(codec: BytePairCodec, lists: pa.Array) -> pa.Array:
    return pa.array(("".join(codec.decode(ids.values.to_numpy() if ids.is_valid else ())) for ids in lists), pa.string())


def token_ids(vocabulary: Vocabulary, text: Column) -> Column:
    """Token ids of each whole text; a null or empty text has none.

    The codec lasts for one task. Python workers live on from stage to stage, and its tables
    would be missing in the stages that follow.
    """

    @arrow_udf(ArrayType(IntegerType(), False))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = vocabulary.new_codec()
        for texts in batches:
            yield _id_lists(codec, texts)
        del codec
        give_back_memory()

    return encode(text)


def token_text(vocabulary: Vocabulary, ids: Column) -> Column:
    """The text of each list of token ids (null: empty)."""

    @arrow_udf(StringType())
    def decode(lists: pa.Array) -> pa.Array:
        return _texts_of(vocabulary.codec(), lists)

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with the columns ``token_ids`` and ``decoded``, the text read back from them.

    One function does both, so that the ids don't travel to a second Python worker.
    """

    @arrow_udf(StructType([StructField("token_ids", ArrayType(IntegerType(), False)), StructField("decoded", StringType())]))
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = vocabulary.codec()
        ids = _id_lists(codec, texts)
        return pa.StructArray.from_arrays([ids, _texts_of(codec, ids)], ["token_ids", "decoded"])

    encoded = docs.withColumn("_encoded", encode_and_decode("text"))
    return encoded.withColumns({name: F.col(f"_encoded.{name}") for name in ("token_ids", "decoded")}).drop("_encoded")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they
    decode to. ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = Vocabulary(spark, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
