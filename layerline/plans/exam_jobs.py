"""Jobs over the exam export: each takes the folder holding the input tables.

Every job reads ``<data_dir>/exam_raw.parquet`` (bronze is the export unchanged) and
returns a DataFrame; jobs that store tables write them under a fresh folder of the
session's shared root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.functions.dates import date_with_format, iso_date, month_of, year_of
from layerline.operators import quality, transforms
from layerline.plans import exams, pipeline
from layerline.session import fresh_folder
from layerline.sources.files import files_state, read_parquet
from layerline.tables import VersionedTable


def exam_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw exam export (bronze input), as delivered."""
    return read_parquet(spark, f"{data_dir.rstrip('/')}/exam_raw.parquet")


def exam_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's Parquet file read as it is: names, types, rows, repeats and NaN."""
    return exam_export(spark, data_dir)


def exam_positive_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows whose repeat count is positive (zero, negative and NULL dropped)."""
    bronze = exam_export(spark, data_dir)
    return transforms.filter_rows(bronze, transforms.positive(bronze, exams.REPEATS))


def exam_without_index(spark: SparkSession, data_dir: str, names=("indice", "_c0")) -> DataFrame:
    """Bronze without the exporter's row index, whether it is named ``indice`` or, as a
    CSV read gives a blank header, ``_c0``; names the table lacks are ignored."""
    return transforms.drop_columns(exam_export(spark, data_dir), names)


def exam_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with every required value present (NaN activity counts as missing)."""
    return transforms.drop_incomplete(exam_export(spark, data_dir), exams.REQUIRED)


def exam_patient_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient and exam date of every bronze row."""
    return transforms.select_columns(exam_export(spark, data_dir), [exams.PATIENT, exams.EXAM_DATE])


def exam_with_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze plus the exam year ``ANO`` and month ``MES`` (NULL when the date is not ISO)."""
    return transforms.derive_columns(exam_export(spark, data_dir), exams.gold_columns())


def _distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return exam_export(spark, data_dir).select(exams.EXAM_DATE).distinct()


def exam_date_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text with its year, NULL for text that is not a real ISO date.

    The distinct texts are few, so they are found first and parsed once each.
    """
    return _distinct_dates(spark, data_dir).select(
        exams.EXAM_DATE, year_of(iso_date(exams.EXAM_DATE)).alias(exams.YEAR)
    )


def exam_date_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text with its month 1-12, NULL for text that is not a real ISO date."""
    return _distinct_dates(spark, data_dir).select(
        exams.EXAM_DATE, month_of(iso_date(exams.EXAM_DATE)).alias(exams.MONTH)
    )


def exam_dmy_dates(spark: SparkSession, data_dir: str, pattern: str = "d/M/yyyy") -> DataFrame:
    """Each distinct date text read day/month/year: year and month, NULL when it does not fit."""
    date = date_with_format(exams.EXAM_DATE, pattern=pattern)
    return _distinct_dates(spark, data_dir).select(
        exams.EXAM_DATE, year_of(date).alias(exams.YEAR), month_of(date).alias(exams.MONTH)
    )


def exam_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the bronze table with their types and nullability."""
    return transforms.describe_schema(spark, exam_export(spark, data_dir))


def exam_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` bronze rows by row index."""
    return transforms.preview(exam_export(spark, data_dir), n, [exams.INDEX])


def exam_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patient ids of the export (NULL once when present)."""
    return quality.distinct_values(exam_export(spark, data_dir), exams.PATIENT)


def exam_patient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct patients, a missing id counting as one value."""
    return quality.distinct_count(exam_export(spark, data_dir), exams.PATIENT, "n_patients")


def exam_layer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct patients of bronze and silver, from one scan of the export.

    Silver is a filter of bronze, so both layers are counted in the same pass: rows are
    counted per patient for each layer (map-side combined, so the QC phantom's many rows
    collapse early), then summed.
    """
    bronze = exam_export(spark, data_dir)
    return quality.entity_counts(bronze, exams.PATIENT, {"bronze": None, "silver": exams.silver_rule()})


def exam_layer_patients_estimate(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients of bronze, silver and gold in one pass with no shuffle.

    Gold has exactly silver's rows, so its estimate is silver's.
    """
    bronze = exam_export(spark, data_dir)
    patient = F.col(exams.PATIENT)
    kept = exams.silver_rule()
    totals = bronze.agg(
        quality.approx_distinct(patient, rsd).alias("bronze"),
        (
            F.approx_count_distinct(F.when(kept, patient), rsd).cast("double")
            + F.coalesce(F.max(F.when(kept & patient.isNull(), 1).otherwise(0)), F.lit(0)).cast("double")
        ).alias("silver"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(layer).alias("layer"), F.col(src).alias("n_entities_approx"))
            for layer, src in (("bronze", "bronze"), ("silver", "silver"), ("gold", "silver"))
        ]
    )
    return totals.select(F.inline(rows))


def exam_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN and empty-text counts of every bronze column, in one pass."""
    return quality.null_profile(exam_export(spark, data_dir))


def exam_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and repeats under a new row index in the export."""
    return quality.duplicate_rows(exam_export(spark, data_dir), [exams.INDEX])


def silver_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows dropped by silver cleaning, per reason (all reasons listed)."""
    return exams.reject_reason_counts(exam_export(spark, data_dir))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows silver drops, with the reason, stored as a quarantine table."""
    table = VersionedTable(spark, fresh_folder(spark, "quarantine") + "/exams")
    commit = table.write(exams.quarantine(exam_export(spark, data_dir)))
    return table.read(commit.version)


def patients_without_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients present in bronze with no row left in silver."""
    return exams.patients_lost(exam_export(spark, data_dir))


def silver_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver patient: exams, first and last exam date (ISO dates only) and the
    number of sites visited.

    One grouping by patient with map-side combining (the distinct-site count is planned
    as a two-level aggregation), so the QC phantom's many exams do not pin one task.
    """
    silver = exams.to_silver(exam_export(spark, data_dir))
    day = iso_date(exams.EXAM_DATE)
    return (
        silver.where(F.col(exams.PATIENT).isNotNull())
        .groupBy(exams.PATIENT)
        .agg(
            F.count(F.lit(1)).alias("n_exams"),
            F.min(day).alias("first_exam"),
            F.max(day).alias("last_exam"),
            F.count_distinct("unidade").alias("n_sites"),
        )
    )


def silver_unregistered_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver patients missing from the patient registry, with their exam counts.

    Exams are first counted per patient (map-side combined, so the QC phantom is one row
    per task), then anti-joined with the registry's ids: the join sees one row per
    patient on each side.
    """
    silver = exams.to_silver(exam_export(spark, data_dir))
    registry = read_parquet(spark, f"{data_dir.rstrip('/')}/patient_roster.parquet")
    per_patient = (
        silver.where(F.col(exams.PATIENT).isNotNull())
        .groupBy(exams.PATIENT)
        .agg(F.count(F.lit(1)).alias("n_exams"))
    )
    return per_patient.join(
        registry.select(F.col("id").alias(exams.PATIENT)), exams.PATIENT, "left_anti"
    )


def exam_unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts gold cannot turn into a year and month, with how often each occurs."""
    return exams.unparsed_dates(exam_export(spark, data_dir))


# ------------------------------------------------------------ stored layers


def _layers(spark: SparkSession, name: str) -> pipeline.LayerTables:
    return pipeline.LayerTables.under(spark, fresh_folder(spark, name))


def bronze_verified_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze as a new version, counting rows while writing, and count them again
    from the stored version: ``rows_in``, ``rows_out``, ``matched``."""
    tables = _layers(spark, "verify")
    step = pipeline.ingest_bronze(exam_export(spark, data_dir), tables, fail_on_mismatch=False)
    return spark.createDataFrame(
        [(step.rows_out, step.rows_read_back, step.rows_out == step.rows_read_back)],
        "rows_in bigint, rows_out bigint, matched boolean",
    )


def silver_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze, then clean the latest bronze into a new silver version."""
    tables = _layers(spark, "silver")
    pipeline.ingest_bronze(exam_export(spark, data_dir), tables)
    step = pipeline.clean_silver(tables)
    return tables.silver.read(step.version)


_PUBLISHED_GOLD: dict[tuple[str, str], str] = {}


def published_gold(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Gold published straight from the export (the silver filter and the gold columns
    run in the same pass as the write, with no intermediate tables).

    Published once per session and state of the export's files. Jobs that change gold start
    from this version (see ``unchanged_gold``) and commit versions of their own.
    """
    key = (spark.sparkContext.applicationId, files_state(spark, f"{data_dir.rstrip('/')}/exam_raw.parquet"))
    path = _PUBLISHED_GOLD.get(key)
    if path is None:
        gold = VersionedTable(spark, fresh_folder(spark, "published") + "/gold/exams")
        gold.write(exams.to_gold(exams.to_silver(exam_export(spark, data_dir))), partition_by=exams.GOLD_PARTITIONS)
        _PUBLISHED_GOLD[key] = path = gold.path
    return VersionedTable(spark, path)


def unchanged_gold(spark: SparkSession, data_dir: str) -> VersionedTable:
    """The published gold, restored to its first version if another job has changed it since."""
    gold = published_gold(spark, data_dir)
    if gold.commit_at().folders != gold.commit_at(0).folders:
        gold.restore(0)
    return gold


def stored_layers(spark: SparkSession, data_dir: str, name: str) -> pipeline.LayerTables:
    tables = _layers(spark, name)
    pipeline.ingest_bronze(exam_export(spark, data_dir), tables)
    pipeline.clean_silver(tables)
    pipeline.publish_gold(tables)
    return tables


def gold_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze -> silver -> gold partitioned by year and month; the rows read back."""
    return stored_layers(spark, data_dir, "gold").gold.read()


def gold_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows per (year, month) partition, the undated NULL partition included.

    Gold is derived on the fly (silver filter plus two date columns) and counted with a
    partial aggregation; there are only as many groups as months.
    """
    gold = exams.to_gold(exams.to_silver(exam_export(spark, data_dir)))
    return gold.groupBy(exams.YEAR, exams.MONTH).agg(F.count(F.lit(1)).alias("n_rows"))


def gold_site_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and exam month of gold: exams, distinct patients and the median stress
    activity.

    The aggregate a gold layer publishes for reporting. Distinct patients and the median
    are exact (of an even number of values, the mean of the middle two). Exams are first
    counted per patient and per activity value, map-side, so a site holding most exams
    does not overload one task and the median works on one entry per value.
    """
    group = ["unidade", exams.YEAR, exams.MONTH]
    gold = exams.to_gold(exams.to_silver(exam_export(spark, data_dir)))
    patients = gold.groupBy(*group, exams.PATIENT).agg(F.count(F.lit(1)).alias("n"))
    counts = patients.groupBy(*group).agg(F.sum("n").alias("n_exams"), F.count(exams.PATIENT).alias("n_patients"))
    values = gold.groupBy(*group, exams.ACTIVITY).agg(F.count(F.lit(1)).alias("n"))
    medians = values.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(
        F.percentile(exams.ACTIVITY, 0.5, F.col("n")).alias("median_stress_activity")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    return counts.join(medians, same).select(*group, "n_exams", "n_patients", "median_stress_activity")


def patient_peak_activity(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Per patient the most activity injected within any ``days`` days, the exposure review.

    Repeated rows count once and values typed in MBq are converted. Exams are summed per
    patient and day before the moving sum, so a patient with very many exams takes no more
    than one row per day into it. Of several days with the same peak, the first is given.
    """
    export = exam_export(spark, data_dir)
    columns = [c for c in export.columns if c != "indice"]
    day = iso_date(exams.EXAM_DATE)
    stress, rest = F.col(exams.ACTIVITY), F.col("atividade_mci_repouso")
    activity = F.when(stress > 100, stress / 37).otherwise(stress) + F.coalesce(F.nanvl(rest, F.lit(0.0)), F.lit(0.0))
    kept = export.where(exams.silver_rule() & day.isNotNull())
    once = kept.groupBy(quality.row_digest(columns).alias("row"), exams.PATIENT, day.alias("day")).agg(F.first(activity).alias("activity"))
    daily = once.groupBy(exams.PATIENT, "day").agg(F.sum("activity").alias("activity"), F.count(F.lit(1)).alias("n"))
    span = Window.partitionBy(exams.PATIENT).orderBy(F.unix_date("day")).rangeBetween(1 - days, Window.currentRow)
    return daily.withColumn("total", F.sum("activity").over(span)).groupBy(exams.PATIENT).agg(
        F.sum("n").alias("n_exams"), F.max("total").alias("peak_activity_mci"), F.max_by("day", F.struct(F.round("total", 6), -F.unix_date("day"))).alias("peak_end")
    )


def gold_one_month(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 2) -> DataFrame:
    """One month of the stored gold table; only that partition's files are listed and read."""
    return published_gold(spark, data_dir).read_partitions({exams.YEAR: year, exams.MONTH: month}, version=0)


def gold_fix_activity_units(spark: SparkSession, data_dir: str, limit: float = 100.0, factor: float = 37.0) -> DataFrame:
    """Correct stress activity recorded in MBq instead of mCi (values above ``limit`` are
    divided by ``factor``); only the months holding such rows are rewritten."""
    gold = unchanged_gold(spark, data_dir)
    gold.update(F.col(exams.ACTIVITY) > F.lit(limit), {exams.ACTIVITY: F.col(exams.ACTIVITY) / F.lit(factor)})
    return gold.read()


def gold_drop_month(spark: SparkSession, data_dir: str, year: int = 2019, month: int = 1) -> DataFrame:
    """Delete one month from gold; only that partition changes, undated rows stay."""
    gold = unchanged_gold(spark, data_dir)
    gold.delete((F.col(exams.YEAR) == F.lit(year)) & (F.col(exams.MONTH) == F.lit(month)))
    return gold.read()


def gold_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the latest gold version to a backup table, keeping its partitioning, and
    fail unless the copy has as many rows as the source version."""
    gold = unchanged_gold(spark, data_dir)
    backup = VersionedTable(spark, fresh_folder(spark, "backup") + "/exams")
    source_rows = gold.read().count()
    commit, copied = gold.copy_to(backup)
    if copied != source_rows:
        raise pipeline.WriteVerificationError(f"backup has {copied} rows, source {source_rows}")
    return backup.read(commit.version)


def bronze_schema_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwriting bronze with silver's narrower rows is refused until explicitly allowed."""
    from layerline.tables import SchemaChangeError

    table = VersionedTable(spark, fresh_folder(spark, "guard") + "/exams")
    bronze = exam_export(spark, data_dir)
    table.write(bronze)
    silver = exams.to_silver(bronze)
    try:
        table.write(silver)
    except SchemaChangeError:
        pass
    else:
        raise AssertionError("a schema change was accepted without permission")
    table.write(silver, allow_schema_change=True)
    return table.read()


def exam_layer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored bronze, silver and gold against the rules table; results are stored
    with each layer's version."""
    rules = pipeline.rules_by_layer(read_parquet(spark, f"{data_dir.rstrip('/')}/quality_rules.parquet"))
    tables = stored_layers(spark, data_dir, "validate")
    results = [
        pipeline.validate_layer(table, layer, rules.get(layer, []))
        for layer, table in tables.by_layer().items()
    ]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each input table of the exam lakehouse."""
    names = ["exam_raw", "exam_feed", "patient_roster", "roster_changes", "roster_ops", "quality_rules"]
    return quality.row_counts(
        {name: read_parquet(spark, f"{data_dir.rstrip('/')}/{name}.parquet") for name in names}
    )
