"""The registry's commit script replayed by Spark against a step-by-step DuckDB replay.

DuckDB applies each scripted commit with plain UPDATE, DELETE and INSERT statements on a
copy of the registry and keeps a copy of every committed version; the Spark jobs must
give the same versions, history, time-travel reads, row counts and differences.
"""

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from layerline.plans import registry, registry_jobs
from layerline.tables import VersionedTable

from .rows import same_rows

COLUMNS = "id, name, birth_date, sex, site, updated_at"


def replay_in_duckdb(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["patient_roster", "roster_changes", "roster_ops"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    con.execute("CREATE TABLE cur AS SELECT * FROM patient_roster")
    con.execute("CREATE TABLE v0 AS SELECT * FROM cur")
    history = [(0, dt.datetime(2025, 3, 1, 8, tzinfo=dt.timezone.utc), "WRITE")]
    ops = con.execute(
        "SELECT op_id, committed_at, operation, condition, assignments, batch_id FROM roster_ops ORDER BY op_id"
    ).fetchall()
    for op_id, at, operation, condition, assignments, batch_id in ops:
        if operation == "UPDATE":
            changed = con.execute(f"SELECT count(*) FROM cur WHERE ({condition}) IS TRUE").fetchone()[0]
            if changed:
                sets = ", ".join(f"{k} = {v}" for k, v in json.loads(assignments).items())
                con.execute(f"UPDATE cur SET {sets} WHERE ({condition}) IS TRUE")
        elif operation == "DELETE":
            changed = con.execute(f"SELECT count(*) FROM cur WHERE ({condition}) IS TRUE").fetchone()[0]
            if changed:
                con.execute(f"DELETE FROM cur WHERE ({condition}) IS TRUE")
        else:
            src = f"(SELECT id, name FROM roster_changes WHERE batch_id = {batch_id})"
            changed = con.execute(f"SELECT count(*) FROM {src}").fetchone()[0]
            clash = con.execute(
                f"SELECT count(*) FROM (SELECT s.id FROM {src} s JOIN cur t ON s.id = t.id GROUP BY s.id HAVING count(*) > 1)"
            ).fetchone()[0]
            assert clash == 0
            if changed:
                con.execute(f"CREATE TEMP TABLE new_rows AS SELECT * FROM {src} s WHERE NOT EXISTS (SELECT 1 FROM cur t WHERE t.id = s.id)")
                con.execute(f"UPDATE cur SET name = s.name FROM {src} s WHERE cur.id = s.id")
                con.execute("INSERT INTO cur (id, name) SELECT id, name FROM new_rows")
                con.execute("DROP TABLE new_rows")
        if changed:
            version = len(history)
            con.execute(f"CREATE TABLE v{version} AS SELECT * FROM cur")
            history.append((version, at, operation))
    return con, history


@pytest.fixture(scope="module")
def replayed(small_dir):
    return replay_in_duckdb(small_dir)


def expected(con, sql):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def test_final_version(spark, small_dir, replayed):
    con, history = replayed
    ok, msg = same_rows(registry_jobs.registry_replay(spark, small_dir), expected(con, f"SELECT {COLUMNS} FROM cur"))
    assert ok, msg


def test_history(spark, small_dir, replayed):
    _, history = replayed
    got = [(r.version, r.timestamp, r.operation) for r in registry_jobs.registry_history(spark, small_dir).collect()]
    want = [(v, t.astimezone(dt.timezone.utc).replace(tzinfo=None), op) for v, t, op in reversed(history)]
    assert got == want


def test_version_ten_and_time_travel(spark, small_dir, replayed):
    con, history = replayed
    ok, msg = same_rows(registry_jobs.registry_at_version(spark, small_dir), expected(con, f"SELECT {COLUMNS} FROM v10"))
    assert ok, msg
    moment = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    version = max(v for v, t, _ in history if t <= moment)
    ok, msg = same_rows(
        registry_jobs.registry_as_of(spark, small_dir), expected(con, f"SELECT {COLUMNS} FROM v{version}")
    )
    assert ok, msg


def test_rows_per_version(spark, small_dir, replayed):
    con, history = replayed
    got = {r.version: r.n_rows for r in registry_jobs.registry_version_sizes(spark, small_dir).collect()}
    assert got == {v: con.execute(f"SELECT count(*) FROM v{v}").fetchone()[0] for v, _, _ in history}


def test_rows_gained_and_lost(spark, small_dir, replayed):
    con, history = replayed
    last = history[-1][0]
    sql = f"""
        SELECT 'added' AS change, * FROM (SELECT {COLUMNS} FROM v{last} EXCEPT ALL SELECT {COLUMNS} FROM v0)
        UNION ALL
        SELECT 'removed', * FROM (SELECT {COLUMNS} FROM v0 EXCEPT ALL SELECT {COLUMNS} FROM v{last})"""
    ok, msg = same_rows(registry_jobs.registry_changes_since_start(spark, small_dir), expected(con, sql))
    assert ok, msg


def test_restore_gives_version_zero(spark, small_dir, replayed):
    con, _ = replayed
    ok, msg = same_rows(registry_jobs.registry_restore_first(spark, small_dir), expected(con, f"SELECT {COLUMNS} FROM v0"))
    assert ok, msg


def test_condition_truth_counts(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW patient_roster AS SELECT * FROM read_parquet('{small_dir}/patient_roster.parquet')")
    ops = duckdb.connect().execute(
        f"SELECT op_id, condition FROM read_parquet('{small_dir}/roster_ops.parquet') "
        "WHERE operation IN ('UPDATE', 'DELETE') ORDER BY op_id"
    ).fetchall()
    want = {
        op_id: con.execute(
            f"SELECT count(*) FILTER (WHERE ({c}) IS TRUE), count(*) FILTER (WHERE ({c}) IS FALSE), "
            f"count(*) FILTER (WHERE ({c}) IS NULL) FROM patient_roster"
        ).fetchone()
        for op_id, c in ops
    }
    got = {r.op_id: (r.n_true, r.n_false, r.n_null) for r in registry_jobs.registry_condition_truth(spark, small_dir).collect()}
    assert got == want


def test_commit_report_of_refused_and_unmatched_steps(spark, scratch):
    ids = "id bigint, name string, birth_date date, sex string, site string, updated_at timestamp"
    patients = spark.createDataFrame([(1, "a", None, "f", "U1", None), (2, None, None, "m", "U1", None)], ids)
    batches = spark.createDataFrame([(0, 1, "x"), (0, 1, "x"), (1, 1, "y"), (1, None, "n"), (1, 5, "n")], "batch_id int, id bigint, name string")
    steps = [
        (1, "MERGE", None, None, 0), (2, "DELETE", "id > 9", None, None), (3, "MERGE", None, None, 7),
        (4, "MERGE", None, None, 1), (5, "UPDATE", "name = 'n'", '{"site": "name", "name": "site"}', None), (6, "DELETE", "name IS NULL", None, None),
    ]
    script = spark.createDataFrame(steps, "op_id int, operation string, condition string, assignments string, batch_id int")
    script = script.withColumn("committed_at", F.timestamp_seconds(F.lit(1_800_000_000) + F.col("op_id")))
    table = VersionedTable(spark, f"{scratch}/patients")
    table.write(patients, timestamp=registry.FIRST_COMMIT)
    outcomes = registry.replay(table, script, batches)
    report = registry.commit_report(table, script, outcomes).orderBy("op_id").drop("committed_at")
    assert [tuple(r) for r in report.collect()] == [
        (0, 0, "WRITE", None, None, "COMMITTED", 0, 0, 2, 2),
        (1, None, "MERGE", None, 0, "REFUSED", 0, 0, 0, 2),
        (2, None, "DELETE", "id > 9", None, "NO_MATCH", 0, 0, 0, 2),
        (3, None, "MERGE", None, 7, "NO_MATCH", 0, 0, 0, 2),
        (4, 1, "MERGE", None, 1, "COMMITTED", 1, 0, 2, 4),
        (5, 2, "UPDATE", "name = 'n'", None, "COMMITTED", 2, 0, 0, 4),
        (6, 3, "DELETE", "name IS NULL", None, "COMMITTED", 0, 3, 0, 1),
    ]
