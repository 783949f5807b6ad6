"""Messages delivered again are stored once, also across restarts of the stream."""

import datetime as dt
import os

from pyspark.sql import functions as F

from layerline.sources import feed as feeds
from layerline.streaming import feed as streams
from layerline.streaming import redeliveries

from .test_feed import T0, message, write_feed_file


def deliveries(spark, *sent):
    """Made-up messages, given as (payload number, partition, offset, minute)."""
    return spark.createDataFrame(
        [(None, message(n), "exams", partition, offset, T0 + dt.timedelta(minutes=minute), 0) for n, partition, offset, minute in sent],
        feeds.FEED_SCHEMA,
    )


def test_runs_are_joined_within_the_pause():
    runs = [((50, 0, 3), 50, False), ((0, 0, 1), 0, False), ((10, 0, 2), 10, False), ((21, 0, 0), 21, False)]
    assert redeliveries.joined_runs(runs, 10) == [((0, 0, 1), 10, False), ((21, 0, 0), 21, False), ((50, 0, 3), 50, False)]
    assert redeliveries.joined_runs([((5, -1, -1), 9, True), ((1, 0, 0), 1, False)], 10) == [((1, 0, 0), 9, True)]


def test_redeliveries_are_known_after_a_restart_and_forgotten_later(spark, scratch):
    incoming, output, checkpoint = f"{scratch}/incoming", f"{scratch}/records", f"{scratch}/cp"
    os.makedirs(incoming)

    def run(name, *sent):
        write_feed_file(deliveries(spark, *sent), incoming, name)
        redeliveries.ingest_once(streams.read_feed_stream(spark, incoming, "part-*.parquet"), output, checkpoint)
        return sorted((r.partition, r.offset) for r in redeliveries.read_once(spark, output).collect())

    stored = [(0, 1), (0, 2), (1, 9)]
    # Payload 1 comes again after 50 and 100 minutes; payload 2 after 61.
    assert run("part-0", (1, 0, 1, 0), (1, 1, 5, 50), (2, 0, 2, 0), (2, 1, 9, 61)) == stored
    assert run("part-1", (1, 0, 3, 100)) == stored
    stored += [(0, 4), (0, 6)]
    assert run("part-2", (3, 0, 4, 2000), (1, 0, 6, 161)) == sorted(stored)
    # Older than anything that is remembered, and yet kept.
    stored += [(1, 7)]
    assert run("part-3", (4, 1, 7, 5)) == sorted(stored)
    kept = spark.read.format("statestore").load(checkpoint)
    assert kept.select(F.explode("value.groupState.last_sent")).count() <= 2
