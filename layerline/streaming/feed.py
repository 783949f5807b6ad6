"""Streaming jobs over the exam message feed.

The feed is any streaming DataFrame with the Kafka source's columns: in production
``spark.readStream.format("kafka")``, in tests a folder of Parquet copies of the log.
Every job runs with a checkpoint and ``trigger(availableNow=True)``: it processes what
has arrived and stops; run again, it continues where it stopped. Outputs are either a
file sink (whose log makes every micro-batch count exactly once) or versioned tables
committed per micro-batch with idempotent upserts, so a batch replayed after a failure
leaves the same rows; nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.plans import exams
from layerline.plans.feed_jobs import feed_silver_records
from layerline.session import fresh_folder, path_exists
from layerline.sources import feed as feeds
from layerline.tables import VersionedTable


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet copies of the log arriving in ``folder`` as a stream with the feed schema."""
    reader = spark.readStream.schema(feeds.FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_feed(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The exam topic as a stream from Kafka; its rows have the feed's columns.

    Needs Spark's Kafka connector on the classpath. ``max_offsets_per_trigger`` bounds
    the size of each micro-batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def _read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything a file sink has committed so far; empty when it has written nothing."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


RECORD_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, num_exame string, id_paciente bigint, "
    "data_exame string, num_repeticao int, hora_injecao_repouso string, "
    "atividade_mci_esforco double, atividade_mci_repouso double, unidade string"
)
_INGEST_SCHEMA = f"{RECORD_SCHEMA}, value binary, well_formed boolean"


def ingest_feed(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Parse each message with the declared field kinds and append it to ``output``,
    partitioned by ``well_formed``: the records in one part, the quarantined messages
    (position and raw bytes) in the other. One file sink, exactly once across restarts;
    runs until caught up."""
    parsed = feeds.parse_messages(stream).select(
        *feeds.POSITION,
        *feeds.RECORD_COLUMNS,
        F.when(~F.col("well_formed"), F.col("value")).alias("value"),
        "well_formed",
    )
    query = (
        parsed.writeStream.format("parquet")
        .partitionBy("well_formed")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()


def read_records(spark: SparkSession, output: str) -> DataFrame:
    """Well-formed records ingested so far."""
    return _read_sink(spark, output, _INGEST_SCHEMA).where("well_formed").select(
        *feeds.POSITION, *feeds.RECORD_COLUMNS
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Malformed messages ingested so far: log position and raw bytes."""
    return _read_sink(spark, output, _INGEST_SCHEMA).where(~F.col("well_formed")).select(
        *feeds.POSITION, "value"
    )


BLOCK = "accession_block"


def accession_block(accession: Column, size: int) -> Column:
    """Block of ``size`` consecutive accession numbers (digits of the accession text);
    NULL when the text holds no number."""
    digits = F.regexp_extract(accession, r"([0-9]+)", 1)
    return F.floor(digits.try_cast("long") / F.lit(size)).cast("long")


def upsert_silver(stream: DataFrame, silver: VersionedTable, checkpoint: str, block_size: int = 100_000) -> None:
    """Keep ``silver`` holding, per accession, the newest record passing the silver rule.

    The table is partitioned by blocks of consecutive accession numbers. Accession
    numbers are issued in increasing order, so new exams and their corrections fall in
    the newest blocks: each micro-batch is reduced to its latest record per accession,
    and only the blocks it touches are read, merged with it and rewritten as one new
    version. The latest record per accession wins the merge, so a late-arriving older
    record never replaces a newer one and replaying a batch changes nothing. Older blocks
    keep their files.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = (
            feed_silver_records(feeds.well_formed(batch))
            .withColumn(BLOCK, accession_block(F.col(exams.ACCESSION), block_size))
            .persist()
        )
        try:
            if incoming.isEmpty():
                return
            if not silver.exists():
                silver.write(incoming, partition_by=[BLOCK], operation="MERGE")
                return
            stored = silver.read_parts(silver.parts_of(incoming))
            silver.replace_partitions(feeds.latest_per_key(stored.unionByName(incoming), exams.ACCESSION), operation="MERGE")
        finally:
            incoming.unpersist()

    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def maintain_feed_gold(stream: DataFrame, gold: VersionedTable, checkpoint: str) -> None:
    """Keep ``gold`` holding the newest silver-valid record of every accession with its
    exam year and month, partitioned by (``ANO``, ``MES``).

    Each micro-batch rewrites only the months it touches: the months of its records and
    the months that currently hold one of its accessions (a correction may move an exam
    to another month). Those months are found by a pass over the accession and date columns
    only; every other month keeps its folder.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = exams.to_gold(feed_silver_records(feeds.well_formed(batch))).persist()
        try:
            if incoming.isEmpty():
                return
            if not gold.exists():
                gold.write(incoming, partition_by=exams.GOLD_PARTITIONS, operation="MERGE")
                return
            touched = gold.parts_of(incoming) | gold.parts_with(incoming.select(exams.ACCESSION))
            merged = feeds.latest_per_key(gold.read_parts(touched).unionByName(incoming), exams.ACCESSION)
            gold.replace_partitions(merged, operation="MERGE", parts=touched)
        finally:
            incoming.unpersist()

    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_silver(silver: VersionedTable) -> DataFrame:
    """The streamed silver table without its block column."""
    return silver.read().drop(BLOCK)


COUNT_SCHEMA = "layer string, id_paciente bigint, n_rows bigint"


def maintain_layer_counts(stream: DataFrame, counts: VersionedTable, checkpoint: str, buckets: int = 32) -> None:
    """Running row counts per layer and patient, kept in the stream's state store.

    Bronze is every well-formed message, silver those passing the silver rule. Each
    micro-batch emits the (layer, patient) counts it changed, and they replace the
    stored counts of those keys, which lie in ``buckets`` folders by their hash (one commit per batch; replaying a batch stores the
    same totals again).
    """
    records = feeds.well_formed(stream)
    layers = F.when(feeds.silver_rule(), F.array(F.lit("bronze"), F.lit("silver"))).otherwise(
        F.array(F.lit("bronze"))
    )
    running = (
        records.select(F.explode(layers).alias("layer"), exams.PATIENT)
        .groupBy("layer", exams.PATIENT)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )

    keys = ["layer", exams.PATIENT]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if counts.exists():
                counts.upsert(batch, keys)
            else:
                counts.write(batch, partition_by=keys, buckets=buckets, operation="MERGE")
        finally:
            batch.unpersist()

    query = (
        running.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def layer_counts_report(spark: SparkSession, counts: VersionedTable, layers=("bronze", "silver")) -> DataFrame:
    """Current rows and distinct patients (NULL counted once) per layer; a layer with no
    rows yet reports zeros."""
    stored = counts.read() if counts.exists() else spark.createDataFrame([], COUNT_SCHEMA)
    totals = stored.groupBy("layer").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_entities"),
    )
    names = spark.createDataFrame([(name,) for name in layers], "layer string")
    return names.join(totals, "layer", "left").select(
        "layer",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_entities", F.lit(0)).cast("bigint").alias("n_entities"),
    )


# --------------------------------------------------------------------- jobs


def _feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """The feed, be it one file or a folder of them. A stream can't be given a single file
    by its plain name, but by a pattern that only this name fits."""
    return read_feed_stream(spark, f"{data_dir.rstrip('/')}/exam_feed.parque[t]", max_files_per_trigger=max_files_per_trigger)


def feed_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream; the well-formed records appended to the table."""
    run = fresh_folder(spark, "feed_ingest")
    ingest_feed(_feed_stream(spark, data_dir), f"{run}/messages", f"{run}/_checkpoint")
    return read_records(spark, f"{run}/messages")


def feed_silver_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the feed's silver table by streaming upserts; the table when caught up."""
    run = fresh_folder(spark, "feed_silver")
    silver = VersionedTable(spark, f"{run}/silver")
    upsert_silver(_feed_stream(spark, data_dir), silver, f"{run}/_checkpoint")
    if not silver.exists():
        return spark.createDataFrame([], RECORD_SCHEMA)
    return read_silver(silver)


def feed_gold_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows of the feed (newest silver-valid record per accession with its exam year
    and month), kept current by a stream that rewrites only the months it touches."""
    run = fresh_folder(spark, "feed_gold")
    gold = VersionedTable(spark, f"{run}/gold")
    maintain_feed_gold(_feed_stream(spark, data_dir), gold, f"{run}/_checkpoint")
    if not gold.exists():
        return spark.createDataFrame([], f"{RECORD_SCHEMA}, ANO int, MES int")
    return gold.read()


def feed_layer_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze and silver row and patient counts of the feed, kept up to date by a stream."""
    run = fresh_folder(spark, "feed_quality")
    counts = VersionedTable(spark, f"{run}/counts")
    maintain_layer_counts(_feed_stream(spark, data_dir), counts, f"{run}/_checkpoint")
    return layer_counts_report(spark, counts)
