"""Exam records arriving as messages on a log (the Kafka source's row shape).

A feed row has ``key``, ``value`` (bytes), ``topic``, ``partition``, ``offset``,
``timestamp`` and ``timestampType``; ``(topic, partition, offset)`` identifies a message.
The same functions work on a batch DataFrame and on a streaming one, so a job can read
``spark.readStream.format("kafka")`` in production and a Parquet copy of the log in tests.

A message is well-formed when its value is UTF-8 text holding one JSON object whose
present, non-null fields have the declared kind. Parsing happens in the JVM with Spark's
VARIANT type, which keeps the JSON kind of each field, so a number sent as text is told
apart from a number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of an exam message: exporter header, column name, kind of JSON value.
FEED_FIELDS = [
    ("Nº EXAME", "num_exame", "string"),
    ("ID PACIENTE", "id_paciente", "integer"),
    ("DATA", "data_exame", "string"),
    ("Nº REPETIÇÃO", "num_repeticao", "integer"),
    ("HORA INJEÇÃO (Repouso)", "hora_injecao_repouso", "string"),
    ("ATIVIDADE (mCi) Esforço", "atividade_mci_esforco", "number"),
    ("ATIVIDADE (mCi) Repouso", "atividade_mci_repouso", "number"),
    ("UNIDADE", "unidade", "string"),
]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

_SPARK_TYPE = {"string": "string", "integer": "bigint", "number": "double"}
_COLUMN_TYPE = {
    "num_exame": "string",
    "id_paciente": "bigint",
    "data_exame": "string",
    "num_repeticao": "int",
    "hora_injecao_repouso": "string",
    "atividade_mci_esforco": "double",
    "atividade_mci_repouso": "double",
    "unidade": "string",
}
POSITION = ["partition", "offset", "timestamp"]
RECORD_COLUMNS = [column for _, column, _ in FEED_FIELDS]
# Newest first by arrival time, then log partition, then offset.
RECENCY = ["timestamp", "partition", "offset"]


def _path(header: str) -> str:
    return '$[0]["' + header.replace("\\", "\\\\").replace('"', '\\"') + '"]'


# Names of the VARIANT types that a field of each kind may have; VOID is a JSON null.
_VARIANT_TYPES = {
    "string": "VOID|STRING",
    "integer": "VOID|TINYINT|SMALLINT|INT|BIGINT",
    "number": r"VOID|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*",
}


def _kind_ok(field: Column, kind: str) -> Column:
    """Whether a field is missing, null or of its kind; its type is looked up only once."""
    return F.coalesce(F.schema_of_variant(field), F.lit("VOID")).rlike(f"^({_VARIANT_TYPES[kind]})$")


def _parsed_with_hash(value: Column) -> Column:
    """A message's text parsed once, as the first of two list elements; the other is its hash.

    The parser stops after the first value it reads. Only a text that is exactly one JSON value
    leaves its hash in the second place; anything more, or a bracket too many, shifts it.
    """
    text = value.cast("string")
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.xxhash64(text).cast("string"), F.lit('"]')))


def _is_object(parsed: Column, value: Column) -> Column:
    """Whether the value is UTF-8 text holding exactly one JSON object."""
    text = value.cast("string")
    whole = F.try_variant_get(parsed, "$[1]", "string") == F.xxhash64(text).cast("string")
    kind = F.schema_of_variant(F.variant_get(parsed, "$[0]", "variant"))
    return F.coalesce(F.is_valid_utf8(text) & whole & kind.startswith("OBJECT"), F.lit(False))


def _checked_fields(parsed: Column, value: Column) -> Column:
    ok = _is_object(parsed, value)
    for header, _, kind in FEED_FIELDS:
        ok = ok & _kind_ok(F.variant_get(parsed, _path(header), "variant"), kind)
    values = [
        F.try_variant_get(parsed, _path(header), _SPARK_TYPE[kind]).try_cast(_COLUMN_TYPE[column]).alias(column)
        for header, column, kind in FEED_FIELDS
    ]
    nothing = [F.lit(None).cast(_COLUMN_TYPE[column]).alias(column) for column in RECORD_COLUMNS]
    return F.when(ok, F.struct(F.lit(True).alias("well_formed"), *values)).otherwise(F.struct(F.lit(False).alias("well_formed"), *nothing))


def parse_messages(feed: DataFrame) -> DataFrame:
    """Feed rows plus ``well_formed`` and one column per declared field.

    Field columns are NULL on malformed messages. Missing fields and JSON nulls are NULL;
    unknown fields are ignored. Each value is parsed once into Spark's VARIANT, which
    keeps the JSON kind of every field. The checks and fields are produced by a
    generator over the parsed column: a filter on them cannot be pushed below it, so
    the optimizer never copies the parse into every field check of the filter.
    """
    parsed = feed.withColumn("__parsed", _parsed_with_hash(F.col("value")))
    return parsed.select(
        *[F.col(f"`{c}`") for c in feed.columns], F.inline(F.array(_checked_fields(F.col("__parsed"), F.col("value"))))
    )


def well_formed(feed: DataFrame) -> DataFrame:
    """Position and fields of every well-formed message (redeliveries included)."""
    return (
        parse_messages(feed)
        .where("well_formed")
        .select(*POSITION, *RECORD_COLUMNS)
    )


def malformed(feed: DataFrame) -> DataFrame:
    """Position and raw bytes of every message that cannot be parsed (NULL values too)."""
    return parse_messages(feed).where(~F.col("well_formed")).select(*POSITION, "value")


def silver_rule() -> Column:
    """Feed records that silver keeps: positive repeat count, patient, rest time and
    stress activity present."""
    return F.coalesce(
        (F.col("num_repeticao") > 0)
        & F.col("id_paciente").isNotNull()
        & F.col("hora_injecao_repouso").isNotNull()
        & F.col("atividade_mci_esforco").isNotNull(),
        F.lit(False),
    )


def latest_per_key(
    records: DataFrame, key: str, order: Sequence[str] = RECENCY
) -> DataFrame:
    """The latest record per non-NULL key, latest meaning greatest ``order`` tuple.

    An aggregation (``max_by``) rather than a window: each task keeps only its latest
    record per key before the shuffle, so a key repeated in a large share of the log
    costs one row per task.
    """
    others = [c for c in records.columns if c != key]
    latest = (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("__row"))
    )
    return latest.select(*[F.col(f"__row.{c}").alias(c) if c != key else F.col(key) for c in records.columns])


def duplicate_payloads(feed: DataFrame) -> DataFrame:
    """Messages whose value bytes repeat an earlier message's (key ignored).

    Output: ``partition``, ``offset`` and ``first_partition``, ``first_offset`` of the
    earliest message (by timestamp, partition, offset) with the same bytes. Payloads are
    compared by their SHA-256 digest, so only 32 bytes per message are shuffled. The
    earliest message per payload is found by an aggregation (map-side combined), and
    only payloads seen at least twice are joined back; a payload repeated very often
    (an error page) is a skewed join key that adaptive execution splits.
    """
    messages = feed.where(F.col("value").isNotNull()).select(
        F.unhex(F.sha2(F.col("value"), 256)).alias("digest"), *POSITION
    )
    firsts = (
        messages.groupBy("digest")
        .agg(
            F.min(F.struct(*RECENCY)).alias("__first"),
            F.count(F.lit(1)).alias("__n"),
        )
        .where(F.col("__n") > 1)
        .select(
            "digest",
            F.col("__first.partition").alias("first_partition"),
            F.col("__first.offset").alias("first_offset"),
        )
    )
    return (
        messages.join(firsts, "digest")
        .where(
            (F.col("partition") != F.col("first_partition"))
            | (F.col("offset") != F.col("first_offset"))
        )
        .select("partition", "offset", "first_partition", "first_offset")
    )


def field_names(feed: DataFrame) -> DataFrame:
    """Distinct top-level field names among values that are UTF-8 JSON objects."""
    parsed = feed.select("value", _parsed_with_hash(F.col("value")).alias("parsed"))
    keys = F.when(_is_object(F.col("parsed"), F.col("value")), F.json_object_keys(F.col("value").cast("string")))
    return parsed.select(F.explode(keys).alias("raw_name")).distinct()


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet copy of the log, with the feed's schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)
