"""File sources: CSV exports, raw Parquet and files named by URL."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.functions.names import normalize_columns
from layerline.session import remove_folder

# CSV dialect of the exports: a header row, fields quoted with '"' and quotes doubled
# inside them, so that fields may hold commas, quotes and line breaks. NULL is an empty
# unquoted field and the empty string a quoted empty field (""). Surrounding spaces are
# data and are kept on both write and read.
_CSV_DIALECT = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "nullValue": ""}
# On read, the parser hands an empty unquoted field over as the null marker and a quoted
# empty field as "", which keeps NULL and empty text apart.
CSV_READ_OPTIONS = {**_CSV_DIALECT, "nullValue": "\u0000", "mode": "FAILFAST"}


def read_csv(
    spark: SparkSession, paths: str | Iterable[str], schema: T.StructType | None = None
) -> DataFrame:
    """CSV files with a header row into a table, keeping the header's column names.

    With ``schema`` the types are declared (no inference pass over the data) and the
    header is checked against the schema's names; text that looks like a date or a
    time stays text. Without it, types are inferred, which reads the input twice.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(paths)


def read_csv_text(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """CSV files with a header row, every column read as text under its header's name
    (one pass, no inference); a blank header becomes ``_c0``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(paths)


# Text that a type can hold and give back unchanged: no leading zeros, spaces or plus signs.
_FITS = {
    "bigint": r"^(0|-?[1-9][0-9]*)$",
    "double": r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?|NaN)$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def fitting_types(texts: DataFrame) -> dict[str, str]:
    """For every text column the first of bigint, double and date that all its values fit, else
    string. All columns are checked in one pass; nothing depends on the day or the time zone, and
    a time such as ``08:30`` stays text."""
    checks = []
    for name in texts.columns:
        value = F.col(f"`{name}`")
        misfits = [F.count_if(value.isNotNull() & ~F.coalesce(value.rlike(p) & value.try_cast(t).isNotNull(), F.lit(False))).alias(t) for t, p in _FITS.items()]
        checks.append(F.struct(F.count(value).alias("values"), *misfits).alias(name))
    counts = texts.agg(*checks).first()
    return {name: next((t for t in _FITS if found["values"] and not found[t]), "string") for name, found in zip(texts.columns, counts)}


def read_untidy_csv(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """CSV files with any header row: names made safe for storage, types taken from the values."""
    texts = normalize_columns(read_csv_text(spark, paths))
    return texts.select(*(F.col(f"`{name}`").cast(kind).alias(name) for name, kind in fitting_types(texts).items()))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files in the same dialect :func:`read_csv` reads."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_parquet(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """A raw Parquet file or folder as it is: names, types and rows unchanged."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def files_state(spark: SparkSession, *paths: str) -> tuple:
    """A short value that changes when the files under the paths do: how many there are, and
    a sum over their names, sizes and times. File contents are not read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return tuple(listed.agg(F.count(F.lit(1)), digest).first())


def _copier(staging: str):
    """The per-partition copy function. It is self-contained (imports inside, no module
    globals) so that executors can run it without this package installed."""

    def copy(batches):
        import hashlib
        import os
        import shutil
        import urllib.parse
        import urllib.request
        import uuid

        import pandas as pd
        from pyarrow import fs

        local = staging
        if local.startswith("file:"):
            local = "/" + local[len("file:"):].lstrip("/")
        filesystem, root = fs.FileSystem.from_uri(local)
        root = root.rstrip("/")
        base = staging.rstrip("/") if "://" in staging else "file://" + local.rstrip("/")
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            staged = []
            for position, url in zip(batch["position"], batch["url"]):
                name = os.path.basename(urllib.parse.urlparse(url).path) or "download"
                # Named by URL, so that a task run again replaces its copy and adds none.
                name = f"{hashlib.sha256(url.encode()).hexdigest()[:24]}-{name}"
                part = f"{root}/_{uuid.uuid4().hex}"
                with urllib.request.urlopen(url) as src, filesystem.open_output_stream(part) as dst:
                    shutil.copyfileobj(src, dst, length=1 << 20)
                filesystem.move(part, f"{root}/{name}")
                staged.append(f"{base}/{name}")
            yield pd.DataFrame({"position": batch["position"], "url": batch["url"], "staged": staged})

    return copy


def stage_urls(urls: DataFrame, staging: str, copies_in_parallel: int = 64) -> DataFrame:
    """Copy every file named in ``urls.url`` into the shared folder ``staging``.

    The copies are spread over tasks (one URL per row, rows repartitioned), so many
    files download in parallel on the executors and none passes through the driver.
    ``staging`` may be any URI Arrow's file systems reach (local or mounted shared
    folder, ``s3://``, ``hdfs://``). Output: ``position``, ``url``, ``staged`` (URI).
    A retried task copies its files again under the same names.
    """
    numbered = urls.select("url").distinct().withColumn("position", F.monotonically_increasing_id())
    return numbered.repartition(copies_in_parallel).mapInPandas(
        _copier(staging), "position long, url string, staged string"
    )


@contextmanager
def staged_files(urls: DataFrame, staging_root: str, copies_in_parallel: int = 64) -> Iterator[tuple[str, int]]:
    """Copy the files named in ``urls.url`` into a new folder of this run under
    ``staging_root`` (see :func:`stage_urls`) and yield ``(folder, number of files)``.
    The folder, which this call created, is removed when the block ends."""
    folder = f"{staging_root.rstrip('/')}/run-{uuid.uuid4().hex}"
    copied = stage_urls(urls, folder, copies_in_parallel).agg(F.count(F.lit(1)).alias("n")).collect()[0].n
    try:
        yield folder, copied
    finally:
        remove_folder(urls.sparkSession, folder)
