"""The layered exam pipeline on a small hand-made export, CSV round trips and plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from layerline.operators import quality
from layerline.plans import exams
from layerline.sources.files import read_csv, write_csv

# Thirteen exam rows made up for the test: rows 3-9 each break one silver rule,
# rows 2 and 11 are repeats, row 10 has no date.
SMALL = [
    (0, 101, "2024-01-15", 1, "08:30", 25.5),
    (1, 101, "2024-02-03", 2, "09:10", 27.0),
    (2, 102, "2024-02-29", 1, "10:00", 24.0),
    (3, 103, "2024-03-01", 0, "08:00", 22.0),
    (4, 104, "2024-03-02", -1, "08:15", 23.0),
    (5, 105, "2024-03-03", None, "08:45", 21.0),
    (6, None, "2024-03-04", 1, "09:00", 26.0),
    (7, 106, "2024-03-05", 1, None, 26.5),
    (8, 107, "2024-03-06", 1, "09:30", None),
    (9, 108, "2024-03-07", 1, "09:45", float("nan")),
    (10, 109, None, 3, "11:00", 28.0),
    (11, 102, "2024-02-29", 1, "10:00", 24.0),
    (12, 110, "2023-12-31", 1, "", 30.0),
]


def small_export(spark, rows=SMALL):
    base = spark.createDataFrame(
        rows,
        "indice bigint, id_paciente bigint, data_exame string, num_repeticao int, "
        "hora_injecao_repouso string, atividade_mci_esforco double",
    )
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in exams.EXAM_SCHEMA.fields[6:]]
    return base.select("*", *extra)


def counts(df):
    return {r.layer: (r.n_rows, r.n_entities) for r in df.collect()}


def test_silver_cleaning_is_idempotent(spark):
    silver = exams.to_silver(small_export(spark))
    again = exams.to_silver(silver.withColumn("indice", F.lit(0).cast("bigint")))
    assert again.count() == silver.count() == 6


def test_csv_round_trip_keeps_nulls_empty_text_and_line_breaks(spark, scratch):
    # Made-up report texts with commas, quotes, line breaks and surrounding spaces.
    rows = [(1, "a, \"quoted\"\nsecond line", " 08:30 "), (2, "", None), (3, None, "")]
    df = spark.createDataFrame(rows, "indice bigint, laudo string, hora string")
    write_csv(df.repartition(2), f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_header_must_match_declared_schema(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "a bigint, b string")
    write_csv(df, f"{scratch}/csv")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/csv", exams.EXAM_SCHEMA).collect()


def test_silver_filters_reach_the_parquet_scan(spark, small_dir):
    plan = exams.to_silver(spark.read.parquet(f"{small_dir}/exam_raw.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(num_repeticao), GreaterThan(num_repeticao,0)" in plan


def test_layer_counts_read_only_the_patient_column(spark, small_dir):
    bronze = spark.read.parquet(f"{small_dir}/exam_raw.parquet")
    plan = quality.entity_counts(bronze, "id_paciente", {"bronze": None})._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id_paciente:bigint>" in plan


def test_staging_nothing_leaves_nothing(spark, scratch):
    from layerline.sources.files import staged_files

    with staged_files(spark.createDataFrame([], "url string"), f"{scratch}/staging") as (folder, copied):
        assert copied == 0
    assert not os.path.exists(folder)


def test_export_with_the_exporters_headers(spark, scratch):
    from layerline.plans.exams import EXPORT_HEADERS, from_export_headers
    from layerline.sources.files import read_csv_text

    export = small_export(spark)
    raw = export.select(*[F.col(c).cast("string").alias(h) for h, c in EXPORT_HEADERS.items()])
    # A made-up bad value in a numeric column reads as NULL instead of failing.
    raw = raw.withColumn("IDADE", F.when(F.col("") == "1", F.lit("sessenta")).otherwise(F.col("IDADE")))
    write_csv(raw.coalesce(1), f"{scratch}/raw")
    table = from_export_headers(read_csv_text(spark, f"{scratch}/raw"))
    assert table.schema == exams.EXAM_SCHEMA
    a, b = table.drop("idade"), export.drop("idade")
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert table.where("indice = 1").first().idade is None
