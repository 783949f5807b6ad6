"""Versions, history, time travel and row changes on a small people table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerline.operators.changes import MergeConflict
from layerline.tables import SchemaChangeError, VersionNotFound, VersionedTable

PEOPLE = "name string, id bigint"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def people(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/people")
    table.write(
        spark.createDataFrame([("Alice", 1), ("Bob", 2), ("Charlie", 3)], PEOPLE),
        timestamp="2025-11-21 14:03:08",
    )
    table.update("name = 'Bob'", {"name": "'Robert'", "id": "100"}, timestamp="2025-11-21 14:03:18")
    return table


def test_update_reads_old_values_and_old_version_stays(people):
    assert rows(people.read()) == rows_of([("Alice", 1), ("Robert", 100), ("Charlie", 3)])
    assert rows(people.read(version=0)) == rows_of([("Alice", 1), ("Bob", 2), ("Charlie", 3)])


def rows_of(values):
    return sorted(values, key=repr)


def test_history_newest_first(people):
    history = people.history().collect()
    assert [(h.version, h.operation) for h in history] == [(1, "UPDATE"), (0, "WRITE")]
    assert people.history().schema.simpleString() == "struct<version:bigint,timestamp:timestamp,operation:string>"


def test_change_matching_nothing_adds_no_version(people):
    assert people.delete("id > 100") is None
    assert people.update("name = 'Nobody'", {"id": "0"}) is None
    assert len(people.log()) == 2


def test_merge_then_delete(spark, people):
    source = spark.createDataFrame([("Alicia", 1), ("Dana", 101), ("Eve", None)], PEOPLE)
    commit = people.merge(source, ["id"], ["name"], timestamp="2025-11-21 14:04:00")
    assert commit.version == 2 and commit.operation == "MERGE"
    assert rows(people.read()) == rows_of(
        [("Alicia", 1), ("Robert", 100), ("Charlie", 3), ("Dana", 101), ("Eve", None)]
    )
    people.delete("id > 100", timestamp="2025-11-21 14:05:00")
    assert rows(people.read()) == rows_of([("Alicia", 1), ("Robert", 100), ("Charlie", 3), ("Eve", None)])


def test_merge_conflict_fails_and_writes_nothing(spark, people):
    source = spark.createDataFrame([("X", 1), ("Y", 1)], PEOPLE)
    with pytest.raises(MergeConflict):
        people.merge(source, ["id"], ["name"])
    assert len(people.log()) == 2


def test_merge_inserts_repeated_new_keys(spark, people):
    people.merge(spark.createDataFrame([("X", 7), ("Y", 7)], PEOPLE), ["id"], ["name"])
    assert rows(people.read().where("id = 7")) == rows_of([("X", 7), ("Y", 7)])


def test_time_travel_bounds(people):
    assert rows(people.read(as_of="2025-11-21 14:03:08")) == rows(people.read(version=0))
    assert rows(people.read(as_of="2025-11-21 14:03:17")) == rows(people.read(version=0))
    assert rows(people.read(as_of="2025-11-21 14:03:18")) == rows(people.read(version=1))
    assert rows(people.read(as_of=dt.datetime(2030, 1, 1))) == rows(people.read(version=1))
    with pytest.raises(VersionNotFound):
        people.read(as_of="2025-11-21 14:00:00")
    with pytest.raises(VersionNotFound):
        people.read(version=99)


def test_failed_write_leaves_latest_version(spark, people):
    failing = people.read().withColumn("name", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception):
        people.write(failing)
    assert len(people.log()) == 2
    assert rows(people.read()) == rows(people.read(version=1))


def test_schema_change_needs_permission(spark, people):
    narrower = people.read().select("name")
    with pytest.raises(SchemaChangeError):
        people.write(narrower)
    assert len(people.log()) == 2
    commit = people.write(narrower, allow_schema_change=True)
    assert people.read().columns == ["name"] and commit.version == 2


def test_restore_commits_old_rows_as_newest(people):
    people.restore(0)
    assert [c.operation for c in people.log()] == ["WRITE", "UPDATE", "RESTORE"]
    assert rows(people.read()) == rows(people.read(version=0))


def test_version_row_counts(spark, people):
    people.delete("id = 1")
    counts = [(r.version, r.operation, r.n_rows) for r in people.version_row_counts().orderBy("version").collect()]
    assert counts == [(0, "WRITE", 3), (1, "UPDATE", 3), (2, "DELETE", 2)]


def test_partitioned_changes_rewrite_only_touched_folders(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/months")
    df = spark.createDataFrame(
        [(1, 2024, 1, 10.0), (2, 2024, 1, 500.0), (3, 2024, 2, 20.0), (4, None, None, 30.0)],
        "k int, y int, m int, v double",
    )
    first = table.write(df, partition_by=["y", "m"])
    assert len(first.folders) == 3
    updated = table.update("v > 100", {"v": "v / 37"})
    assert {f.part for f in set(first.folders) & set(updated.folders)} == {".2024,.2", "null,null"}
    deleted = table.delete("y = 2024 AND m = 2")
    assert len(deleted.folders) == 2
    assert rows(table.read()) == rows_of([(1, 2024, 1, 10.0), (2, 2024, 1, 500.0 / 37), (4, None, None, 30.0)])
    assert table.read().columns == ["k", "y", "m", "v"]
    assert rows(table.read_partitions({"y": None, "m": None})) == rows_of([(4, None, None, 30.0)])
    assert rows(table.read_partitions({"m": 1})) == rows_of([(1, 2024, 1, 10.0), (2, 2024, 1, 500.0 / 37)])


def test_rows_may_move_to_another_partition(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/moves")
    table.write(spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "k int, p string"), partition_by=["p"])
    table.update("k = 1", {"p": "'b'"})
    assert rows(table.read_partitions({"p": "b"})) == rows_of([(1, "b"), (2, "b"), (3, "b")])
    table.delete("p = 'b' AND k < 3")
    assert rows(table.read()) == [(3, "b")] and table.read_partitions({"p": "a"}).count() == 0


def test_replace_partitions_keeps_other_folders(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/refresh")
    first = table.write(
        spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, p string"), partition_by=["p"]
    )
    second = table.replace_partitions(spark.createDataFrame([(9, "b"), (8, None)], "k int, p string"))
    assert len(set(first.folders) & set(second.folders)) == 1
    assert rows(table.read()) == rows_of([(1, "a"), (9, "b"), (8, None)])


def test_empty_partitioned_version_is_readable(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/empty")
    commit = table.write(spark.createDataFrame([], "k int, p int"), partition_by=["p"])
    assert commit.folders == () and table.read().count() == 0
    assert table.read().columns == ["k", "p"]


def test_merge_reads_and_rewrites_only_folders_of_its_keys(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/hashed")
    first = table.write(spark.range(100).selectExpr("id", "'x' AS name"), partition_by=["id"], buckets=8)
    assert len(first.folders) == 8
    source = spark.createDataFrame([(5, "five")], "id bigint, name string")
    read = []
    table._rows = lambda commit, folders, rows=table._rows: read.append(len(folders)) or rows(commit, folders)
    merged = table.merge(source, ["id"], ["name"])
    assert read == [1] and len(set(first.folders) & set(merged.folders)) == 7
    assert rows(table.read().where("name <> 'x'")) == [(5, "five")] and table.read().count() == 100


def test_merge_with_expressions_over_both_sides(spark, scratch):
    for partition_by in ([], ["site"]):
        table = VersionedTable(spark, f"{scratch}/merge-{len(partition_by)}")
        old = [(1, "a", 5, "x"), (2, "b", 5, "y"), (None, "n", 5, "y")]
        table.write(spark.createDataFrame(old, "id bigint, name string, seen int, site string"), partition_by=partition_by)
        source = spark.createDataFrame([(1, None, 9), (2, "B", 1), (3, "C", 2), (None, "N", 3)], "patient bigint, name string, sent int")
        commit = table.merge(
            source,
            "target.id = source.patient",
            update={"name": "source.name", "seen": "greatest(target.seen, source.sent)"},
            insert={"id": "source.patient", "name": "upper(source.name)", "seen": "source.sent"},
        )
        assert (commit.operation, commit.n_updated, commit.n_inserted, commit.n_rows) == ("MERGE", 2, 2, 5)
        assert rows(table.read()) == rows_of(
            [(1, None, 9, "x"), (2, "B", 5, "y"), (None, "n", 5, "y"), (3, "C", 2, None), (None, "N", 3, None)]
        )
        with pytest.raises(ValueError):
            table.merge(source, "target.id = source.patient", update={"nmae": "source.name"}, insert={})
        with pytest.raises(MergeConflict):
            table.merge(source.union(source), "target.id = source.patient", update={"name": "source.name"}, insert={})
        assert len(table.log()) == 2


def test_history_keeps_what_each_commit_did(spark, people):
    people.merge(spark.createDataFrame([("Al", 1), ("New", 9)], PEOPLE), ["id"], ["name"])
    people.delete("id > 50 AND name IS NOT NULL")
    details = VersionedTable(spark, people.path).history(details=True).orderBy("version").drop("version", "timestamp")
    assert [tuple(r) for r in details.collect()] == [
        ("WRITE", None, 0, 0, 3, 3),
        ("UPDATE", "name = 'Bob'", 1, 0, 0, 3),
        ("MERGE", "target.`id` = source.`id`", 1, 0, 1, 4),
        ("DELETE", "id > 50 AND name IS NOT NULL", 0, 1, 0, 3),
    ]


def test_history_size_does_not_follow_the_number_of_files(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/many")
    assert len(table.write(spark.range(0, 1000, numPartitions=40)).folders) == 1


def test_partition_values_with_special_characters(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/odd names")
    values = [(1, "a/b c%"), (2, "x=y"), (3, None), (4, "plain"), (5, ""), (6, "null"), (7, "é,*~'")]
    table.write(spark.createDataFrame(values, "k int, p string"), partition_by=["p"])
    assert rows(table.read()) == rows_of(values)
    assert [r.k for r in table.read_partitions({"p": "a/b c%"}).collect()] == [1]
    for k, p in values:
        assert [tuple(r) for r in table.read_partitions({"p": p}).collect()] == [(k, p)]
    table.update("k = 2", {"k": "20"})
    assert rows(table.read()) == rows_of([(20, "x=y"), *[v for v in values if v[0] != 2]])
    assert {r.version: r.n_rows for r in table.version_row_counts().collect()} == {0: 7, 1: 7}


def test_two_writers_cannot_commit_the_same_version(spark, people, monkeypatch):
    from layerline.tables import ConcurrentCommit

    # A second writer that read the history before the first one committed.
    other = VersionedTable(spark, people.path)
    stale = other.log()
    people.delete("id = 1")
    monkeypatch.setattr(other, "log", lambda: stale)
    with pytest.raises(ConcurrentCommit):
        other.write(people.read())
    assert [c.operation for c in people.log()] == ["WRITE", "UPDATE", "DELETE"]


def test_every_version_stays_readable_by_another_session_of_the_table(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/versions")
    table.write(spark.range(40).selectExpr("id", "id % 3 AS p"), partition_by=["p"])
    expected = [set(range(40))]
    for low in [35, 30, 25, 20, 15]:
        table.delete(f"id >= {low}")
        expected.append(set(range(low)))
    table.restore(2)
    expected.append(expected[2])
    fresh = VersionedTable(spark, table.path)
    for v, ids in enumerate(expected):
        assert {r.id for r in fresh.read(version=v).collect()} == ids
    counts = {r.version: r.n_rows for r in fresh.version_row_counts().collect()}
    assert counts == {v: len(ids) for v, ids in enumerate(expected)}
