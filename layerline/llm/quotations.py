"""Reply threads from messages that quote each other.

Lines that begin with ``>`` are quoted, once per mark. A message's own lines and its quoted
passages are normalised (letters and digits only) and hashed, whole and line by line. Each hash
is also taken together with the quotes below the passage, 1, 2, 4, 8... levels of them. Quoted
hashes are looked up among the own passages of all earlier messages. A message replies to the
latest one that wrote its least nested quotes and that agrees with most of the quotes below
them, so a short answer that many have given leads to the right one. If that message is
missing, deeper quotes lead to the next one up the thread.

Messages keep their own text, without quotes and the lines that introduce them. A message
that quotes nothing known begins a thread. Null texts are messages without text. Rows that are
equal in everything count once; different messages may share an id, so each has a key too.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from layerline.llm.hot_keys import join_by_key
from layerline.llm.words import stored

_MARKS = re.compile(r"\s{0,3}((?:>[ \t]?)+)")
_INTRODUCTION = re.compile(r"(On|Am|Le|El)\b.*(wrote|schrieb|a écrit|escribió)\s*:\s*")
_OTHER_SIGNS = re.compile(r"[\W_]+")

_NUMBERS = ("level", "below", "letters")
_PASSAGE = StructType([StructField("hash", BinaryType()), *(StructField(name, IntegerType()) for name in _NUMBERS)])
_PARSED = StructType([StructField("own_text", StringType()), StructField("passages", ArrayType(_PASSAGE))])


def _normalised(lines: list[str]) -> str:
    return _OTHER_SIGNS.sub(" ", " ".join(lines).lower()).strip()


def _digest(*parts: bytes) -> bytes:
    return hashlib.blake2b(b"\n".join(parts), digest_size=16).digest()


def _passages(runs: list[tuple[int, list[str]]]) -> list[dict]:
    """Every run of lines and each of its lines, alone and with 1, 2, 4... levels below it."""
    deepest = max(level for level, _ in runs)
    whole = [_normalised([line for at, lines in runs if at == level for line in lines]).encode() for level in range(deepest + 1)]
    found = []
    for level in {level for level, _ in runs}:
        units = dict.fromkeys(_normalised(unit) for at, lines in runs if at == level for unit in (lines, *([line] for line in lines)))
        below = 0
        while level + below <= deepest:
            quotes = _digest(*whole[level + 1 : level + 1 + below])
            found += [{"hash": _digest(unit.encode(), quotes), "level": level, "below": below, "letters": len(unit)} for unit in units if unit]
            below = 2 * below or 1
    return found


def parse_message(text: str) -> dict:
    """The message's own text, and the passages of every quote level (0: its own)."""
    runs: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        body = line[marks.end() :] if marks else line
        if level and runs and runs[-1][0] == 0 and _INTRODUCTION.fullmatch(runs[-1][1][-1].strip()):
            runs[-1][1].pop()
            if not runs[-1][1]:
                runs.pop()
        if not runs or runs[-1][0] != level:
            runs.append((level, []))
        runs[-1][1].append(body)
    own = "\n".join("\n".join(lines) for level, lines in runs if level == 0).strip()
    return {"own_text": own, "passages": _passages(runs) if runs else []}


@arrow_udf(_PARSED)
def parsed_messages(texts: pa.Array) -> pa.Array:
    passages = pa.list_(pa.struct([("hash", pa.binary()), *((name, pa.int32()) for name in _NUMBERS)]))
    return pa.array([parse_message(text.as_py() or "") for text in texts], pa.struct([("own_text", pa.string()), ("passages", passages)]))


def message_key() -> Column:
    """A digest of a message's id, time and text, as ids may repeat or be missing."""
    return F.md5(F.to_json(F.struct("message_id", "sent", "text")))


def latest_writers(spark: SparkSession, passages: DataFrame) -> DataFrame:
    """Quoted passages with ``writer``, the latest earlier message that has them as its own.

    All passages are sorted by hash and message and cut into slices of like size, so that one
    that fills a large part of the table is spread over many tasks. Where a hash goes on in
    the next slice, that slice is told the last writer before it.
    """
    order = ["hash", "message", "own"]  # quotes come before the passages of the same message
    dealt = stored(spark, passages.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), "passages")
    writer = F.when(F.col("own"), F.col("message"))
    # No more hashes than slices can go on from one slice to the next.
    long = dealt.groupBy("hash").agg(F.min("slice").alias("low"), F.max("slice").alias("high")).where("low < high").select("hash")
    ends = dealt.join(F.broadcast(long), "hash").groupBy("hash", "slice").agg(F.max(writer).alias("latest"))
    earlier = Window.partitionBy("hash").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("hash", "slice", F.max("latest").over(earlier).alias("before"))
    within = Window.partitionBy("hash", "slice").orderBy("message", "own").rowsBetween(Window.unboundedPreceding, -1)
    found = dealt.withColumn("latest", F.last(writer, ignorenulls=True).over(within)).where("NOT own")
    found = found.join(F.broadcast(ends), ["hash", "slice"], "left").withColumn("writer", F.coalesce("latest", "before"))
    return found.where("writer IS NOT NULL").select("message", "level", "below", "letters", "writer")


def thread_starts(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For every message its thread's first one (``up``, ``up_id``) and the ``depth`` below it.

    ``links`` holds ``message_key``, the message above (itself, if none) and the depth, 0 or 1.
    Each pass doubles the steps; messages that have reached the top take no further part.
    """
    links = stored(spark, links.withColumn("at_top", F.col("depth") == 0), "replies")
    while not links.where("NOT at_top").isEmpty():
        open_links = links.where("NOT at_top").select("message_key", "up", "depth")
        above = links.select(F.col("message_key").alias("up"), F.col("up").alias("next"), F.col("up_id"), F.col("depth").alias("steps"), "at_top")
        above = open_links.groupBy("up").agg(F.count("*").alias("replies")).join(above, "up")
        further = join_by_key(open_links, above, "up", "replies").select(
            "message_key", F.col("next").alias("up"), "up_id", (F.col("depth") + F.col("steps")).alias("depth"), "at_top"
        )
        links = stored(spark, links.where("at_top").unionByName(further), "replies")
    return links.drop("at_top")


def reply_threads(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Messages in reply order: ``thread_id``, ``depth``, ``message_id``, ``reply_to`` and
    ``text`` without quotes; ``thread_key``, ``message_key`` and ``reply_key`` tell messages of
    the same id apart.

    ``messages`` holds ``message_id``, ``sent`` (anything that sorts by time of sending) and
    ``text``. Quotes are looked up in the whole table. Every message comes after the one it
    replies to.
    """
    once = messages.select("message_id", "sent", "text").distinct()
    once = once.select("message_id", "sent", message_key().alias("message_key"), parsed_messages("text").alias("m"))
    parsed = stored(spark, once.select("message_id", "sent", "message_key", "m.*"), "messages")
    message = F.struct("sent", "message_id", "message_key").alias("message")
    passages = parsed.select(message, F.explode("passages").alias("p")).select("message", "p.*", (F.col("p.level") == 0).alias("own"))
    votes = latest_writers(spark, passages).groupBy("message.message_key", "level", "below", "writer").agg(F.sum("letters").alias("letters"))
    best = F.max(F.struct((-F.col("level")).alias("nearness"), "below", "letters", "writer")).alias("best")
    replies = votes.groupBy("message_key").agg(best).select(
        "message_key", F.col("best.writer.message_id").alias("reply_to"), F.col("best.writer.message_key").alias("reply_key")
    )
    linked = stored(spark, parsed.drop("passages").join(replies, "message_key", "left"), "linked-messages")
    is_reply = F.col("reply_key").isNotNull()
    starts = thread_starts(spark, linked.select(
        "message_key", F.coalesce("reply_key", "message_key").alias("up"),
        F.when(is_reply, F.col("reply_to")).otherwise(F.col("message_id")).alias("up_id"), is_reply.cast("int").alias("depth"),
    ))
    threads = linked.join(starts, "message_key").withColumnsRenamed({"up": "thread_key", "up_id": "thread_id", "own_text": "text"})
    threads = threads.orderBy("thread_id", "thread_key", "depth", "sent", "message_id", "message_key")
    return threads.select("thread_id", "depth", "message_id", "reply_to", "text", "thread_key", "message_key", "reply_key")
