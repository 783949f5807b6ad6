"""Jobs over the patient registry: row changes, versions, history and time travel.

Each job takes the folder holding ``patient_roster``, ``roster_changes`` and
``roster_ops`` and writes its versioned tables under a fresh folder of the session's
shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.operators import changes
from layerline.plans import registry
from layerline.session import fresh_folder
from layerline.sources.files import files_state, read_parquet
from layerline.tables import VersionedTable

_HISTORIES: dict[tuple[str, str], tuple[str, list[registry.Outcome]]] = {}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def _fresh_registry(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    table = VersionedTable(spark, fresh_folder(spark, name) + "/patients")
    table.write(_table(spark, data_dir, "patient_roster"), timestamp=registry.FIRST_COMMIT)
    return table


def _replayed(spark: SparkSession, data_dir: str) -> tuple[VersionedTable, list[registry.Outcome]]:
    """The registry with the whole commit script replayed, and what became of each step.

    Replayed once per session and state of the input files; the jobs below that only read the
    history share it.
    """
    inputs = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in ("patient_roster", "roster_ops", "roster_changes")]
    key = (spark.sparkContext.applicationId, files_state(spark, *inputs))
    if key not in _HISTORIES:
        table = _fresh_registry(spark, data_dir, "registry")
        _HISTORIES[key] = table.path, registry.replay(table, _table(spark, data_dir, "roster_ops"), _table(spark, data_dir, "roster_changes"))
    path, outcomes = _HISTORIES[key]
    return VersionedTable(spark, path), outcomes


def registry_history_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """The registry with its whole history; fails if a step of the script was refused."""
    table, outcomes = _replayed(spark, data_dir)
    refused = [o.op_id for o in outcomes if o.status == "REFUSED"]
    if refused:
        raise changes.MergeConflict(f"several changes match one patient in the merges {refused}")
    return table


def registry_commit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every commit of the script did to the registry, refused ones included."""
    table, outcomes = _replayed(spark, data_dir)
    return registry.commit_report(table, _table(spark, data_dir, "roster_ops"), outcomes)


def registry_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry brought up to date from all its change batches in one merge.

    Each patient's latest change counts: the last one sent, then of the latest batch, then the
    greatest name. The registry is stored by the hash of its ids, so that a merge reads and
    rewrites only the folders that its ids fall into.
    """
    table = VersionedTable(spark, fresh_folder(spark, "latest") + "/patients")
    table.write(_table(spark, data_dir, "patient_roster"), partition_by=[registry.KEY], buckets=16, timestamp=registry.FIRST_COMMIT)
    latest = F.max(F.struct("sent_at", "batch_id", "name")).alias("last")
    sent = _table(spark, data_dir, "roster_changes").where("id IS NOT NULL").groupBy("id").agg(latest).select("id", "last.*")
    table.merge(
        sent,
        "target.id = source.id",
        update={"name": "source.name", "updated_at": "greatest(target.updated_at, source.sent_at)"},
        insert={"id": "source.id", "name": "source.name", "updated_at": "source.sent_at"},
    )
    return table.read()


def names_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name that the registry or a change gave a patient: ``id``, ``at``, ``name``.

    Of several names given at one instant the one of the latest batch holds, then the
    greatest; the registry's own yields to any change.
    """
    roster = _table(spark, data_dir, "patient_roster").select(
        "id", F.col("updated_at").alias("at"), F.struct(F.lit(0).alias("change"), F.lit(None).cast("int").alias("batch_id"), "name").alias("given")
    )
    sent = _table(spark, data_dir, "roster_changes").where("id IS NOT NULL").select(
        "id", F.col("sent_at").alias("at"), F.struct(F.lit(1).alias("change"), F.col("batch_id").cast("int").alias("batch_id"), "name").alias("given")
    )
    return roster.union(sent).groupBy("id", "at").agg(F.max("given").alias("given")).select("id", "at", "given.name")


def patient_name_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name each patient had from when to when, from the registry and its changes.

    The same name again begins no period.
    """
    names = names_given(spark, data_dir)
    by_time = Window.partitionBy("id").orderBy("at")
    begins = (F.row_number().over(by_time) == 1) | ~F.col("name").eqNullSafe(F.lag("name").over(by_time))
    periods = names.withColumn("begins", begins).where("begins")
    return periods.select("id", "name", F.col("at").alias("valid_from"), F.lead("at").over(by_time).alias("valid_to"))


def registry_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case lower-case 'f' sex codes, keeping the old code in the site column.

    Both assignments read the old row: an updated row gets sex 'F' and site like 'U03-f'.
    """
    table = _fresh_registry(spark, data_dir, "update")
    table.update("sex = 'f'", {"sex": "'F'", "site": "concat(site, '-', sex)"})
    return table.read()


def registry_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete patients born before 1930 or without a name (NULL conditions keep the row)."""
    table = _fresh_registry(spark, data_dir, "delete")
    table.delete("birth_date < DATE'1930-01-01' OR name IS NULL")
    return table.read()


def registry_merge_batch(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """Upsert one batch of registry changes by patient id as one new version."""
    table = _fresh_registry(spark, data_dir, "merge")
    batch = _table(spark, data_dir, "roster_changes").where(F.col("batch_id") == batch_id)
    table.merge(batch.select(registry.KEY, *registry.MERGED_COLUMNS), [registry.KEY], registry.MERGED_COLUMNS)
    return table.read()


def registry_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change batches in which several rows would update the same registered patient."""
    return changes.merge_conflicts(
        _table(spark, data_dir, "patient_roster"),
        _table(spark, data_dir, "roster_changes"),
        [registry.KEY],
        ["batch_id"],
    )


def registry_condition_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRUE/FALSE/NULL counts of each scripted condition over the original registry."""
    return registry.condition_truth_counts(
        _table(spark, data_dir, "patient_roster"), _table(spark, data_dir, "roster_ops")
    )


def registry_overwrite_subset(spark: SparkSession, data_dir: str, site: str = "U01") -> DataFrame:
    """Replace the registry with its own rows of one site; the old rows stay version 0."""
    table = _fresh_registry(spark, data_dir, "overwrite")
    table.write(table.read().where(F.col("site") == F.lit(site)))
    return table.read()


def registry_partitioned_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the registry one directory per site and read it back in its column order."""
    table = VersionedTable(spark, fresh_folder(spark, "by_site") + "/patients")
    table.write(_table(spark, data_dir, "patient_roster"), partition_by=["site"])
    return table.read()


def registry_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after replaying every scripted commit."""
    return registry_history_table(spark, data_dir).read()


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version, commit time and operation of every registry version, newest first."""
    return registry_history_table(spark, data_dir).history()


def registry_at_version(spark: SparkSession, data_dir: str, version: int = 10) -> DataFrame:
    """The registry as it was at one version."""
    return registry_history_table(spark, data_dir).read(version=version)


def registry_as_of(spark: SparkSession, data_dir: str, when: str = "2025-03-02T00:00:00+00:00") -> DataFrame:
    """The registry as it was at a moment: the latest version committed at or before it."""
    return registry_history_table(spark, data_dir).read(as_of=when)


def registry_version_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in every registry version, with its commit time and operation."""
    return registry_history_table(spark, data_dir).version_row_counts()


def registry_changes_since_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows gained and lost between version 0 and the latest version."""
    table = registry_history_table(spark, data_dir)
    return changes.multiset_diff(table.read(version=0), table.read())


def registry_restore_first(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Replay the commit script on a registry of this job's own, then restore an earlier version
    as its newest."""
    table = _fresh_registry(spark, data_dir, "restore")
    registry.replay(table, _table(spark, data_dir, "roster_ops"), _table(spark, data_dir, "roster_changes"))
    table.restore(version)
    return table.read()
