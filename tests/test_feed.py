"""Parsing the exam message feed, and the streaming jobs across restarts."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from layerline.plans.feed_jobs import feed_silver_records
from layerline.sources import feed as feeds
from layerline.streaming import feed as streams
from layerline.tables import VersionedTable

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def message(n, **fields):
    record = {
        "Nº EXAME": f"AC{n:011d}", "ID PACIENTE": 1000 + n, "DATA": "2024-01-05",
        "Nº REPETIÇÃO": 1, "HORA INJEÇÃO (Repouso)": "08:30",
        "ATIVIDADE (mCi) Esforço": 25.5, "ATIVIDADE (mCi) Repouso": 9.1, "UNIDADE": "U01",
    }
    record.update(fields)
    return json.dumps({k: v for k, v in record.items() if v is not ...}, ensure_ascii=False).encode()


# Message values made up for the test, one per case.
CASES = [
    ("plain", message(1), True),
    ("extra field", message(2, OBS="x"), True),
    ("missing field", message(3, UNIDADE=...), True),
    ("json null", message(4, **{"ID PACIENTE": None}), True),
    ("integral activity", message(5, **{"ATIVIDADE (mCi) Esforço": 30}), True),
    ("count as text", message(6, **{"Nº REPETIÇÃO": "1"}), False),
    ("decimal comma", message(7, **{"ATIVIDADE (mCi) Esforço": "25,5"}), False),
    ("fraction as patient id", message(8, **{"ID PACIENTE": 10.5}), False),
    ("number as date", message(9, DATA=20240105), False),
    ("truncated", message(10)[:40], False),
    ("null value", None, False),
    ("html page", b"<html><body>502 Bad Gateway</body></html>", False),
    ("array", b"[1, 2]", False),
    ("trailing text", message(11) + b" x", False),
    ("two objects", message(12) + message(13), False),
    ("text and a brace after the object", message(14) + b" x }", False),
    ("two objects with a comma", message(15) + b", " + message(16), False),
    ("count beyond an integer", message(17, **{"Nº REPETIÇÃO": 3_000_000_000}), True),
    ("invalid utf-8", b'{"N\xba EXAME": "AC1"}', False),
]


def feed_df(spark, values, start=0, partition=0):
    rows = [
        (None, v, "exames.cintilografia", partition, start + i, T0 + dt.timedelta(minutes=start + i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, feeds.FEED_SCHEMA)


def test_well_formed_rules(spark):
    parsed = feeds.parse_messages(feed_df(spark, [v for _, v, _ in CASES])).orderBy("offset").collect()
    got = {name: r.well_formed for (name, _, _), r in zip(CASES, parsed)}
    assert got == {name: ok for name, _, ok in CASES}
    plain = parsed[0]
    assert (plain.num_exame, plain.id_paciente, plain.num_repeticao, plain.atividade_mci_esforco) == (
        "AC00000000001", 1001, 1, 25.5
    )
    assert parsed[2].unidade is None and parsed[3].id_paciente is None
    assert parsed[4].atividade_mci_esforco == 30.0
    quarantined = feeds.malformed(feed_df(spark, [v for _, v, _ in CASES])).count()
    assert quarantined == sum(1 for _, _, ok in CASES if not ok)


def test_latest_record_per_accession_ignores_arrival_order(spark):
    values = [message(1, UNIDADE="A"), message(1, UNIDADE="B"), message(2)]
    df = feed_df(spark, values).withColumn(
        "timestamp", F.when(F.col("offset") == 1, F.lit(T0 - dt.timedelta(days=1))).otherwise(F.col("timestamp"))
    )
    latest = {r.num_exame: r.unidade for r in feeds.latest_per_key(feeds.well_formed(df), "num_exame").collect()}
    assert latest == {"AC00000000001": "A", "AC00000000002": "U01"}


def test_redelivered_payloads_point_at_the_first_copy(spark):
    df = feed_df(spark, [message(1), message(2), message(1), message(1)])
    got = sorted((r.offset, r.first_offset) for r in feeds.duplicate_payloads(df).collect())
    assert got == [(2, 0), (3, 0)]


def write_feed_file(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    part = [f for f in os.listdir(f"{folder}/_tmp_{name}") if f.endswith(".parquet")][0]
    os.replace(f"{folder}/_tmp_{name}/{part}", f"{folder}/{name}.parquet")


def test_feed_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    first = feed_df(spark, [message(i) for i in range(5)] + [b"{broken"])
    second = feed_df(spark, [message(i, UNIDADE="U02") for i in range(3)], start=100)
    output, checkpoint = f"{scratch}/messages", f"{scratch}/cp"
    write_feed_file(first, incoming, "part-0")
    streams.ingest_feed(streams.read_feed_stream(spark, incoming, "part-*.parquet"), output, checkpoint)
    streams.ingest_feed(streams.read_feed_stream(spark, incoming, "part-*.parquet"), output, checkpoint)
    assert streams.read_records(spark, output).count() == 5
    write_feed_file(second, incoming, "part-1")
    streams.ingest_feed(streams.read_feed_stream(spark, incoming, "part-*.parquet"), output, checkpoint)
    got = sorted((r.partition, r.offset) for r in streams.read_records(spark, output).collect())
    assert got == [(0, i) for i in range(5)] + [(0, 100 + i) for i in range(3)]
    quarantined = streams.read_quarantine(spark, output).collect()
    assert [(r.offset, bytes(r.value)) for r in quarantined] == [(5, b"{broken")]


def test_streaming_upsert_equals_batch_latest(spark, scratch):
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    newer = feed_df(spark, [message(1, UNIDADE="NEW"), message(2)], start=50)
    older = feed_df(spark, [message(1, UNIDADE="OLD"), message(3, **{"Nº REPETIÇÃO": 0})], start=10, partition=1)
    silver = VersionedTable(spark, f"{scratch}/silver")
    write_feed_file(newer, incoming, "part-0")
    streams.upsert_silver(streams.read_feed_stream(spark, incoming), silver, f"{scratch}/cp")
    write_feed_file(older, incoming, "part-1")
    streams.upsert_silver(streams.read_feed_stream(spark, incoming), silver, f"{scratch}/cp")
    table = streams.read_silver(silver)
    got = {r.num_exame: r.unidade for r in table.collect()}
    assert got == {"AC00000000001": "NEW", "AC00000000002": "U01"}
    batch = feed_silver_records(feeds.well_formed(newer.unionByName(older)))
    assert sorted(map(tuple, batch.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)
    assert len(silver.log()) == 2


def test_stream_layer_counts_survive_restart(spark, scratch):
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    counts, checkpoint = VersionedTable(spark, f"{scratch}/counts"), f"{scratch}/cp"
    write_feed_file(feed_df(spark, [message(1), message(2, **{"ID PACIENTE": None})]), incoming, "part-0")
    streams.maintain_layer_counts(streams.read_feed_stream(spark, incoming), counts, checkpoint)
    write_feed_file(
        feed_df(spark, [message(3, **{"ID PACIENTE": 1001}), message(4, **{"Nº REPETIÇÃO": -1}),
                        message(5, **{"ID PACIENTE": None})], start=10),
        incoming, "part-1",
    )
    streams.maintain_layer_counts(streams.read_feed_stream(spark, incoming), counts, checkpoint)
    got = {r.layer: (r.n_rows, r.n_entities) for r in streams.layer_counts_report(spark, counts).collect()}
    assert got == {"bronze": (5, 3), "silver": (2, 1)}
    assert counts.read().where("id_paciente IS NULL").count() == 1


def python_reading(value):
    """The feed rule written out in plain Python: the expected reading of one message."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")

        def no_repeats(pairs):
            keys = [k for k, _ in pairs]
            if len(keys) != len(set(keys)):
                raise ValueError("repeated key")
            return dict(pairs)

        def no_constants(name):
            raise ValueError(name)

        obj = json.loads(text, object_pairs_hook=no_repeats, parse_constant=no_constants)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    kinds = {"string": (str,), "integer": (int,), "number": (int, float)}
    record = {}
    for header, column, kind in feeds.FEED_FIELDS:
        v = obj.get(header)
        if v is not None and (isinstance(v, bool) or not isinstance(v, kinds[kind])):
            return None
        record[column] = float(v) if kind == "number" and v is not None else v
    return record


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_message_read_as_plain_python_reads_it(spark, data_root, folder):
    path = f"{data_root}/{folder}/exam_feed.parquet"
    if not os.path.exists(path):
        pytest.skip("input not present")
    parsed = feeds.parse_messages(feeds.read_feed_table(spark, path)).collect()
    for row in parsed:
        want = python_reading(row.value)
        assert row.well_formed == (want is not None), (row.partition, row.offset)
        if want is not None:
            got = {c: row[c] for c in feeds.RECORD_COLUMNS}
            assert got == want, (row.partition, row.offset)


def test_streaming_upsert_rewrites_only_touched_accession_blocks(spark, scratch):
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    silver = VersionedTable(spark, f"{scratch}/silver")
    write_feed_file(feed_df(spark, [message(1), message(250)]), incoming, "part-0")
    streams.upsert_silver(streams.read_feed_stream(spark, incoming), silver, f"{scratch}/cp", block_size=100)
    write_feed_file(feed_df(spark, [message(251, UNIDADE="U09")], start=10), incoming, "part-1")
    streams.upsert_silver(streams.read_feed_stream(spark, incoming), silver, f"{scratch}/cp", block_size=100)
    first, second = silver.log()
    untouched = [f for f in first.folders if f.part == ".0"]
    assert untouched and set(untouched) <= set(second.folders)
    got = sorted((r.num_exame, r.unidade) for r in streams.read_silver(silver).collect())
    assert got == [("AC00000000001", "U01"), ("AC00000000250", "U01"), ("AC00000000251", "U09")]


def test_feed_gold_moves_corrected_exams_between_months(spark, scratch):
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    gold = VersionedTable(spark, f"{scratch}/gold")
    first = feed_df(
        spark, [message(1, DATA="2024-01-10"), message(2, DATA="2024-03-01"), message(3, DATA="2024-05-02")], start=10
    )
    write_feed_file(first, incoming, "part-0")
    streams.maintain_feed_gold(streams.read_feed_stream(spark, incoming), gold, f"{scratch}/cp")
    # A correction moves exam 1 to February; an older copy of exam 2 arrives late.
    later = feed_df(spark, [message(1, DATA="2024-02-10")], start=50)
    stale = feed_df(spark, [message(2, DATA="2023-12-01")], start=0, partition=3)
    write_feed_file(later.unionByName(stale), incoming, "part-1")
    streams.maintain_feed_gold(streams.read_feed_stream(spark, incoming), gold, f"{scratch}/cp")
    got = sorted((r.num_exame, r.ANO, r.MES) for r in gold.read().collect())
    assert got == [("AC00000000001", 2024, 2), ("AC00000000002", 2024, 3), ("AC00000000003", 2024, 5)]
    first_version, second_version = gold.log()
    may = [f for f in first_version.folders if f.part == ".2024,.5"]
    assert may and may == [f for f in second_version.folders if f.part == ".2024,.5"]


def test_kafka_reader_needs_the_connector(spark):
    # Without Spark's Kafka connector on the classpath the source cannot be found.
    with pytest.raises(Exception, match="(?i)kafka"):
        streams.read_kafka_feed(spark, "localhost:9092", "exames.cintilografia", max_offsets_per_trigger=1000)
