"""Column-name cleaning, date text parsing and the row-level operators."""

import pytest
from pyspark.sql import functions as F

from layerline.functions.dates import date_with_format, iso_date
from layerline.functions.names import ColumnNameCollision, clean_name, normalize_columns
from layerline.operators import transforms


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("Nº REPETIÇÃO", "N_num_REPETIÇÃO"),
        ("ATIVIDADE (mCi) Esforço", "ATIVIDADE_mCi_Esforço"),
        ("mg/dL", "mg_dL"),
        ("1º exame", "1_num_exame"),
        ("N° X", "N°_X"),
        ("a  b", "a__b"),
        ("a,b;c=d", "a,b;c=d"),
        ("a.b", "a.b"),
    ],
)
def test_clean_name(raw, clean):
    assert clean_name(raw) == clean


def test_normalize_columns_is_one_projection_and_idempotent(spark):
    df = spark.createDataFrame([(1, 2)], "`Nº REPETIÇÃO` int, `mg/dL` int")
    once = normalize_columns(df)
    assert once.columns == ["N_num_REPETIÇÃO", "mg_dL"]
    assert normalize_columns(once).columns == once.columns


def test_normalize_columns_collision_raises(spark):
    with pytest.raises(ColumnNameCollision):
        normalize_columns(spark.createDataFrame([(1, 2)], "`a b` int, `A_b` int"))


def test_date_text(spark):
    df = spark.createDataFrame(
        [(t,) for t in ["2024-01-15", " 2024-1-5 ", "2023-02-29", "31/02/2024", "15/01/2024", "5/1/2024",
                        "05/01/2024", "2024-13-01", "", "ontem", None, "12024-01-01", "2024-01-15x"]],
        "t string",
    )
    got = {
        r.t: (r.iso, r.dmy)
        for r in df.select(
            "t",
            iso_date("t").cast("string").alias("iso"),
            date_with_format("t").cast("string").alias("dmy"),
        ).collect()
    }
    assert got["2024-01-15"] == ("2024-01-15", None)
    assert got[" 2024-1-5 "] == ("2024-01-05", None)
    assert got["2023-02-29"] == (None, None)
    assert got["31/02/2024"] == (None, None)
    assert got["15/01/2024"] == (None, "2024-01-15")
    assert got["5/1/2024"] == (None, "2024-01-05")
    assert got["05/01/2024"] == (None, "2024-01-05")
    for bad in ["2024-13-01", "", "ontem", None, "12024-01-01", "2024-01-15x"]:
        assert got[bad] == (None, None)


def test_drop_incomplete_treats_nan_as_missing_and_empty_text_as_value(spark):
    df = spark.createDataFrame(
        [(1, "", 1.0), (2, None, 1.0), (3, "x", float("nan")), (4, "x", None)], "k int, s string, d double"
    )
    assert [r.k for r in transforms.drop_incomplete(df, ["s", "d"]).collect()] == [1]
    with pytest.raises(ValueError):
        transforms.drop_incomplete(df, ["missing"])


def test_drop_columns_ignores_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert transforms.drop_columns(df, ["a", "zzz"]).columns == ["b"]


def test_derive_columns_replaces_any_letter_case_in_place(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, ano int, c int")
    out = transforms.derive_columns(df, {"ANO": F.lit(9), "MES": F.lit(1)})
    assert out.columns == ["a", "ANO", "c", "MES"]
    assert tuple(out.first()) == (1, 9, 3, 1)


def test_positive_reads_text_as_a_number(spark):
    df = spark.createDataFrame([("0.5",), ("abc",), ("0",), (None,), ("-1",), ("2",)], "n string")
    kept = transforms.filter_rows(df, transforms.positive(df, "n"))
    assert sorted(r.n for r in kept.collect()) == ["0.5", "2"]


def test_preview_is_a_repeatable_top_n(spark):
    df = spark.range(100).select((99 - F.col("id")).alias("i"))
    assert [r.i for r in transforms.preview(df, 5, ["i"]).collect()] == [0, 1, 2, 3, 4]


def test_describe_schema(spark):
    df = spark.createDataFrame([(1, "a", 1.0)], "x bigint, y string, z double")
    got = [tuple(r) for r in transforms.describe_schema(spark, df).collect()]
    assert got == [(1, "x", "bigint", True), (2, "y", "string", True), (3, "z", "double", True)]


def test_object_store_settings_take_credentials_from_the_environment(monkeypatch):
    from layerline.session import object_store_settings

    # Made-up credentials for the test.
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "test-key")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "test-secret")
    got = object_store_settings("http://store:9000")
    assert got["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert got["spark.hadoop.fs.s3a.access.key"] == "test-key"
    assert got["spark.hadoop.fs.s3a.secret.key"] == "test-secret"
    assert got["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert got["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"


def test_shared_root_comes_from_the_session(spark):
    from layerline.session import fresh_folder, shared_root

    root = shared_root(spark)
    assert root.rstrip("/").endswith("checkpoints") or "checkpoints" in root
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b and a.startswith(root)
