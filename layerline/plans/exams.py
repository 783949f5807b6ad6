"""The scintigraphy exam export and its bronze, silver and gold layers.

* bronze: the export as delivered, every row kept;
* silver: rows with a positive repeat count and all required values, the exporter's
  row index dropped; nothing is trimmed, cast or deduplicated;
* gold: silver plus the exam year ``ANO`` and month ``MES``, stored one directory per
  month, with undated rows in the NULL partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.functions.dates import iso_date, month_of, year_of
from layerline.operators import transforms

# Columns of the exam export, in the exporter's order.
EXAM_SCHEMA = T.StructType(
    [
        T.StructField("indice", T.LongType()),
        T.StructField("id_paciente", T.LongType()),
        T.StructField("data_exame", T.StringType()),
        T.StructField("num_repeticao", T.IntegerType()),
        T.StructField("hora_injecao_repouso", T.StringType()),
        T.StructField("atividade_mci_esforco", T.DoubleType()),
        T.StructField("num_exame", T.StringType()),
        T.StructField("unidade", T.StringType()),
        T.StructField("sexo", T.StringType()),
        T.StructField("idade", T.IntegerType()),
        T.StructField("peso_kg", T.DoubleType()),
        T.StructField("glicemia_mg_dl", T.IntegerType()),
        T.StructField("tipo_esforco", T.StringType()),
        T.StructField("hora_injecao_esforco", T.StringType()),
        T.StructField("atividade_mci_repouso", T.DoubleType()),
        T.StructField("laudo", T.StringType()),
    ]
)

# Exporter's CSV headers of the exam columns, in the exporter's order (the row index has a
# blank header).
EXPORT_HEADERS = {
    "": "indice",
    "ID PACIENTE": "id_paciente",
    "DATA": "data_exame",
    "Nº REPETIÇÃO": "num_repeticao",
    "HORA INJEÇÃO (Repouso)": "hora_injecao_repouso",
    "ATIVIDADE (mCi) Esforço": "atividade_mci_esforco",
    "Nº EXAME": "num_exame",
    "UNIDADE": "unidade",
    "SEXO": "sexo",
    "IDADE": "idade",
    "PESO (kg)": "peso_kg",
    "GLICEMIA mg/dL": "glicemia_mg_dl",
    "TIPO ESFORÇO": "tipo_esforco",
    "HORA INJEÇÃO (Esforço)": "hora_injecao_esforco",
    "ATIVIDADE (mCi) Repouso": "atividade_mci_repouso",
    "LAUDO": "laudo",
}

INDEX = "indice"
PATIENT = "id_paciente"
REPEATS = "num_repeticao"
REST_TIME = "hora_injecao_repouso"
ACTIVITY = "atividade_mci_esforco"
EXAM_DATE = "data_exame"
ACCESSION = "num_exame"
REQUIRED = [PATIENT, REPEATS, REST_TIME, ACTIVITY]
YEAR = "ANO"
MONTH = "MES"
GOLD_PARTITIONS = [YEAR, MONTH]

# Reasons a bronze row does not reach silver, in the order they are checked.
REJECT_REASONS = ["repeat_count", "missing_patient", "missing_rest_time", "missing_activity"]


def from_export_headers(raw: DataFrame) -> DataFrame:
    """An export read with the exporter's own headers (all values as text) in the exam
    schema: headers mapped to column names (Spark names a blank header ``_c0``), values
    read as the column's type, with NULL for text that does not fit it."""
    by_header = {**EXPORT_HEADERS, "_c0": INDEX}
    present = {by_header[c]: c for c in raw.columns if c in by_header}
    missing = [f.name for f in EXAM_SCHEMA.fields if f.name not in present]
    if missing:
        raise ValueError(f"export lacks the columns {missing}")
    return raw.select(
        *[
            F.col(f"`{present[f.name]}`").try_cast(f.dataType).alias(f.name)
            for f in EXAM_SCHEMA.fields
        ]
    )


def silver_rule() -> Column:
    """TRUE for bronze rows that silver keeps (never NULL)."""
    activity = F.col(ACTIVITY)
    return F.coalesce(
        (F.col(REPEATS) > 0)
        & F.col(PATIENT).isNotNull()
        & F.col(REST_TIME).isNotNull()
        & activity.isNotNull()
        & ~F.isnan(activity),
        F.lit(False),
    )


def reject_reason() -> Column:
    """Why silver drops a bronze row (first reason that applies), NULL when it keeps it."""
    activity = F.col(ACTIVITY)
    return (
        F.when(F.coalesce(F.col(REPEATS) <= 0, F.lit(True)), F.lit(REJECT_REASONS[0]))
        .when(F.col(PATIENT).isNull(), F.lit(REJECT_REASONS[1]))
        .when(F.col(REST_TIME).isNull(), F.lit(REJECT_REASONS[2]))
        .when(activity.isNull() | F.isnan(activity), F.lit(REJECT_REASONS[3]))
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Bronze -> silver: positive repeat count, required values present, index dropped.

    A filter and a projection only, fused into the scan's codegen stage; the repeat-count
    and NOT NULL filters reach the Parquet reader.
    """
    return (
        bronze.transform(transforms.filter_rows, transforms.positive(bronze, REPEATS))
        .transform(transforms.drop_columns, [INDEX])
        .transform(transforms.drop_incomplete, REQUIRED)
    )


def gold_columns() -> dict[str, Column]:
    """``ANO`` and ``MES`` of the exam date (NULL when it is not a real ISO date)."""
    date = iso_date(EXAM_DATE)
    return {YEAR: year_of(date), MONTH: month_of(date)}


def to_gold(silver: DataFrame) -> DataFrame:
    """Silver -> gold rows: adds ``ANO`` and ``MES`` (NULL for text that is not an ISO date)."""
    return transforms.derive_columns(silver, gold_columns())


def to_gold_schema() -> T.StructType:
    """Schema of gold rows."""
    fields = [f for f in EXAM_SCHEMA.fields if f.name != INDEX]
    return T.StructType(
        fields + [T.StructField(YEAR, T.IntegerType()), T.StructField(MONTH, T.IntegerType())]
    )


def quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze rows that silver drops, unchanged, with ``reject_reason``."""
    return bronze.where(~silver_rule()).withColumn("reject_reason", reject_reason())


def reject_reason_counts(bronze: DataFrame) -> DataFrame:
    """Rows dropped by silver per reason; every reason appears, with 0 when unused."""
    reason = reject_reason()
    totals = bronze.agg(
        *[F.count_if(reason == F.lit(r)).alias(f"r{i}") for i, r in enumerate(REJECT_REASONS)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(r).alias("reason"), F.col(f"r{i}").cast("bigint").alias("n_rows"))
            for i, r in enumerate(REJECT_REASONS)
        ]
    )
    return totals.select(F.inline(rows))


def patients_lost(bronze: DataFrame) -> DataFrame:
    """Non-NULL patients present in bronze with no row left in silver.

    One grouping by patient (map-side combined) instead of a bronze-silver anti join.
    """
    return (
        bronze.where(F.col(PATIENT).isNotNull())
        .groupBy(PATIENT)
        .agg(F.max(silver_rule().cast("int")).alias("_kept"))
        .where(F.col("_kept") == 0)
        .select(PATIENT)
    )


def unparsed_dates(bronze: DataFrame) -> DataFrame:
    """Distinct non-NULL date texts that gold cannot turn into a year and month, with counts."""
    return (
        bronze.where(F.col(EXAM_DATE).isNotNull() & iso_date(EXAM_DATE).isNull())
        .groupBy(EXAM_DATE)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
