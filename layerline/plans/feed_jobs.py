"""Batch jobs over the exam message feed (``<data_dir>/exam_feed.parquet``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.functions.dates import iso_date, month_of, utc_month_start, year_of
from layerline.functions.names import ColumnNameCollision, clean_name_column
from layerline.plans import exams
from layerline.session import fresh_folder
from layerline.sources import feed as feeds
from layerline.tables import VersionedTable


def exam_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_feed_table(spark, f"{data_dir.rstrip('/')}/exam_feed.parquet")


def feed_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be parsed, with their log position and raw bytes."""
    return feeds.malformed(exam_feed(spark, data_dir))


def feed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload repeats an earlier message byte for byte."""
    return feeds.duplicate_payloads(exam_feed(spark, data_dir))


def feed_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest well-formed message per accession number."""
    return feeds.latest_per_key(feeds.well_formed(exam_feed(spark, data_dir)), exams.ACCESSION)


def feed_export_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields in which the latest message of an accession and its export rows differ.

    One row per accession, field and distinct export value; an accession that the export
    lacks gives one row for the field ``num_exame``. Accessions compare upper-cased without
    outer spaces, texts exactly, NULL equals NULL and NaN counts as NULL.
    """
    latest = latest_export_messages(spark, data_dir)
    export = export_with_accession(spark, data_dir).where("_accession IS NOT NULL")

    def field(column: str, kind: str) -> Column:
        text = kind == "string"
        values = []
        for side in ("m", "e"):
            value = F.col(f"{side}.{column}")
            number = F.nanvl(value.cast("double"), F.lit(None).cast("double")) if not text else F.lit(None).cast("double")
            values.append((value if text else F.lit(None).cast("string"), number))
        (feed_text, feed_number), (export_text, export_number) = values
        return F.struct(
            F.lit(column).alias("field"), feed_text.alias("feed_text"), export_text.alias("export_text"),
            feed_number.alias("feed_number"), export_number.alias("export_number"),
        )

    compared = [field(column, kind) for _, column, kind in feeds.FEED_FIELDS if column != exams.ACCESSION]
    joined = latest.alias("m").join(export.alias("e"), F.col(f"m.{exams.ACCESSION}") == F.col("e._accession"), "left")
    missing = F.array(field(exams.ACCESSION, "string").withField("feed_text", F.lit(None).cast("string")))
    fields = F.when(F.col("e._accession").isNull(), missing).otherwise(F.array(*compared))
    rows = joined.select(F.col(f"m.{exams.ACCESSION}").alias(exams.ACCESSION), F.inline(fields))
    same = F.col("feed_text").eqNullSafe(F.col("export_text")) & F.col("feed_number").eqNullSafe(F.col("export_number"))
    return rows.where(~same | (F.col("field") == exams.ACCESSION)).distinct()


def accession() -> Column:
    """The accession number as it is compared: upper case, without outer spaces."""
    return F.upper(F.trim(exams.ACCESSION))


def latest_export_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest well-formed message about each exam of the export, by its accession number."""
    feed = feeds.read_feed_table(spark, f"{data_dir.rstrip('/')}/export_feed.parquet")
    return feeds.latest_per_key(feeds.well_formed(feed).withColumn(exams.ACCESSION, accession()), exams.ACCESSION)


def export_with_accession(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/exam_raw.parquet").withColumn("_accession", accession())


def corrected_exams(export: DataFrame, latest: DataFrame) -> DataFrame:
    """The export with each exam's latest message applied.

    A message's values replace those of every row with its accession number; what it leaves out
    or sends as null stays, as does the number itself. A message about an exam that the export
    lacks becomes a row. Rows without a number, which may be many, take no part in the join.
    """
    columns = [c for c in export.columns if c != "_accession"]
    sent = [c for c in feeds.RECORD_COLUMNS if c != exams.ACCESSION]
    messages = latest.select(F.col(exams.ACCESSION).alias("_sent"), F.struct(*sent).alias("_new"))
    numbered = export.where("_accession IS NOT NULL")
    joined = numbered.join(messages, F.col("_accession") == F.col("_sent"), "left")
    corrected = joined.select(*(F.coalesce(F.col(f"_new.{c}"), F.col(c)).alias(c) if c in sent else F.col(c) for c in columns))
    missing = latest.join(numbered.select("_accession"), F.col(exams.ACCESSION) == F.col("_accession"), "left_anti")
    added = missing.select(*(F.col(c) if c in feeds.RECORD_COLUMNS else F.lit(None).cast(export.schema[c].dataType).alias(c) for c in columns))
    return corrected.unionByName(export.where("_accession IS NULL").select(*columns)).unionByName(added)


def silver_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver cleaned from the export after its feed's corrections and new exams are applied.

    The plain silver is the table's first version, the corrected one its next."""
    silver = VersionedTable(spark, fresh_folder(spark, "corrected") + "/silver/exams")
    export = export_with_accession(spark, data_dir)
    silver.write(exams.to_silver(export.drop("_accession")))
    silver.write(exams.to_silver(corrected_exams(export, latest_export_messages(spark, data_dir))))
    return silver.read()


def feed_silver_records(records: DataFrame) -> DataFrame:
    """The latest message per accession among those passing the silver rule."""
    return feeds.latest_per_key(records.where(feeds.silver_rule()), exams.ACCESSION)


def feed_clean_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field name used by the feed's JSON objects with its storage-safe name.

    Fails when two cleaned names are equal ignoring case.
    """
    names = feeds.field_names(exam_feed(spark, data_dir)).withColumn(
        "clean_name", clean_name_column("raw_name")
    )
    clash = (
        names.groupBy(F.lower("clean_name").alias("k"))
        .agg(F.count(F.lit(1)).alias("n"), F.collect_set("raw_name").alias("raw"))
        .where(F.col("n") > 1)
        .limit(1)
        .collect()
    )
    if clash:
        raise ColumnNameCollision(f"field names clean to the same column: {sorted(clash[0].raw)}")
    return names


def feed_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exam month: silver-valid feed rows and those that arrived in a later UTC month."""
    records = feeds.well_formed(exam_feed(spark, data_dir)).where(feeds.silver_rule())
    date = iso_date(exams.EXAM_DATE)
    dated = records.select(
        year_of(date).alias(exams.YEAR),
        month_of(date).alias(exams.MONTH),
        F.trunc(date, "month").alias("exam_month"),
        utc_month_start("timestamp").alias("arrival_month"),
    ).where(F.col("exam_month").isNotNull())
    return dated.groupBy(exams.YEAR, exams.MONTH).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("arrival_month") > F.col("exam_month")).alias("n_late"),
    )


def feed_as_gold_rows(records: DataFrame) -> DataFrame:
    """Feed records in gold's shape: the export's columns the feed lacks are NULL."""
    columns = []
    for field in exams.EXAM_SCHEMA.fields:
        if field.name == exams.INDEX:
            continue
        if field.name in records.columns:
            columns.append(F.col(field.name).cast(field.dataType))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return exams.to_gold(records.select(*columns))


def gold_refresh_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the gold months that newly arrived feed records touch; all other months
    keep their files. One new gold version."""
    from layerline.plans import exam_jobs

    gold = exam_jobs.unchanged_gold(spark, data_dir)
    fresh = feed_silver_records(feeds.well_formed(exam_feed(spark, data_dir)))
    gold.replace_partitions(feed_as_gold_rows(fresh))
    return gold.read()
