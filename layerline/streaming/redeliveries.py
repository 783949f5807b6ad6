"""Exam messages stored once, although the log may deliver them again.

A message is a redelivery if the same bytes came at most a pause before it, be it as a first
delivery or as a redelivery itself. The same bytes after a longer silence are a new message.
The stream remembers, per payload, when it was last delivered, and forgets it once the
watermark shows that nothing can follow it within the pause.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from layerline.session import fresh_folder
from layerline.sources import feed as feeds
from layerline.streaming.feed import RECORD_SCHEMA, _feed_stream, _read_sink

PAUSE_SECONDS = 3600
#: Payloads are remembered in groups by the first hex digits of their digest, as one call of
#: Python for each payload would take most of the time. Larger micro-batches need more digits.
GROUP_DIGITS = 2

_MESSAGE = "partition int, offset bigint, sent bigint, value binary"
_REMEMBERED = "digests array<string>, first_sent array<bigint>, last_sent array<bigint>"

#: Position of the first message (sent, partition, offset), time of the last one, and whether
#: one of them is stored already.
Run = tuple[tuple[int, int, int], int, bool]


def joined_runs(runs: list[Run], pause: int) -> list[Run]:
    """Runs of deliveries, joined where one begins within ``pause`` of the end of another."""
    joined: list[Run] = []
    for first, last, is_stored in sorted(runs):
        if joined and first[0] - joined[-1][1] <= pause:
            begin, end, before = joined[-1]
            joined[-1] = (begin, max(end, last), before or is_stored)
        else:
            joined.append((first, last, is_stored))
    return joined


def first_deliveries(stream: DataFrame, pause_seconds: int = PAUSE_SECONDS, delay: str = "1 hour") -> DataFrame:
    """Position and value of every message of ``stream`` that is no redelivery.

    Within a micro-batch the order of rows doesn't matter. A message that arrives in a later
    batch than its own redelivery counts as delivered already. ``delay`` says how far messages
    may lag behind the newest one and still be compared; later ones are kept, not dropped.
    Messages without a value are left out. A message repeated many times takes no more memory
    than one; a group holds the different payloads of its micro-batch and of the last pause.
    """
    pause = pause_seconds * 1_000_000

    def unseen(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known = zip(*state.get) if state.exists else ()
        runs: dict[str, list[Run]] = {digest: [((first, -1, -1), last, True)] for digest, first, last in known}
        values: dict[str, bytes] = {}
        for chunk in chunks:
            new: dict[str, list[Run]] = {}
            for digest, value, *position in zip(*(chunk[name].tolist() for name in ("digest", "value", "sent", "partition", "offset"))):
                values.setdefault(digest, value)
                new.setdefault(digest, []).append((tuple(position), position[0], False))
            for digest, more in new.items():
                runs[digest] = joined_runs(runs.get(digest, []) + more, pause)
        watermark = state.getCurrentWatermarkMs()
        latest = [(digest, found[-1][0][0], found[-1][1]) for digest, found in runs.items() if (found[-1][1] + pause) // 1000 >= watermark]
        state.update(tuple(map(list, zip(*latest))) or ([], [], []))
        state.setTimeoutTimestamp(max([watermark, *((last + pause) // 1000 for *_, last in latest)]) + 1)
        first = [(partition, offset, sent, values[digest]) for digest, found in runs.items() for (sent, partition, offset), _, is_stored in found if not is_stored]
        if first:
            yield pd.DataFrame(first, columns=["partition", "offset", "sent", "value"])

    # Spark drops rows whose event time is behind the watermark. The watermark only drives the
    # forgetting here, so its column has no values any more when the rows are grouped.
    timed = stream.where("value IS NOT NULL").withColumn("event_time", F.col("timestamp")).withWatermark("event_time", delay)
    messages = timed.select(
        "partition", "offset", F.unix_micros("timestamp").alias("sent"), "value", F.sha2("value", 256).alias("digest"),
        F.substring(F.sha2("value", 256), 1, GROUP_DIGITS).alias("payloads"), F.lit(None).cast("timestamp").alias("event_time", metadata=timed.schema["event_time"].metadata),
    )
    found = messages.groupBy("payloads").applyInPandasWithState(
        unseen, _MESSAGE, _REMEMBERED, "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.select("partition", "offset", F.timestamp_micros("sent").alias("timestamp"), "value")


def ingest_once(stream: DataFrame, output: str, checkpoint: str, pause_seconds: int = PAUSE_SECONDS) -> None:
    """Append the well-formed messages that are no redeliveries to ``output``; runs until
    caught up. Positions, remembered payloads and written files are committed together by
    micro-batch, so a restart neither loses nor repeats a message."""
    query = (
        feeds.well_formed(first_deliveries(stream, pause_seconds))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()


def read_once(spark: SparkSession, output: str) -> DataFrame:
    """Records stored so far."""
    return _read_sink(spark, output, RECORD_SCHEMA)


def feed_records_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read as a stream, every redelivered message stored only once."""
    run = fresh_folder(spark, "feed_once")
    ingest_once(_feed_stream(spark, data_dir), f"{run}/records", f"{run}/_checkpoint")
    return read_once(spark, f"{run}/records")
