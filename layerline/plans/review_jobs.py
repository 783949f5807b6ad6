"""Jobs that review exams before they are published, and publish them without patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.functions.dates import iso_date, year_of
from layerline.operators import quality
from layerline.plans import exam_jobs, exams
from layerline.plans.registry_jobs import names_given
from layerline.session import fresh_folder
from layerline.sources.files import read_parquet
from layerline.tables import VersionedTable

SITE = "unidade"


def distinct_exams(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every different silver exam; exams that only the exporter's row index tells
    apart are one. Rows are compared by digest, so reports and other texts are not shuffled."""
    export = exam_jobs.exam_export(spark, data_dir).where(exams.silver_rule())
    digest = quality.row_digest([c for c in export.columns if c != exams.INDEX])
    once = export.groupBy(digest.alias("exam")).agg(F.first(F.struct(*columns)).alias("row"))
    return once.select("row.*")


def exam_dose_outliers(spark: SparkSession, data_dir: str, deviations: float = 5.0) -> DataFrame:
    """Exams whose injected activity per kilogram lies far from their site's usual range.

    The range is the site's median and the median distance from it, both exact: rows are first
    counted per value, of which a site has only as many as scales and dose meters can show, so the
    medians need no sort of a whole site. An exam is listed if it lies more than ``deviations``
    such distances away. Exams without a site are one site.
    """
    columns = [exams.ACCESSION, exams.PATIENT, exams.EXAM_DATE, SITE, exams.ACTIVITY, "peso_kg"]
    weight = F.col("peso_kg")
    weighed = distinct_exams(spark, data_dir, columns).where((weight > 0) & (weight < float("inf")))
    doses = weighed.withColumn("mci_per_kg", F.col(exams.ACTIVITY) / weight)
    values = doses.groupBy(F.col(SITE).alias("site"), "mci_per_kg").agg(F.count(F.lit(1)).alias("n"))
    medians = values.groupBy("site").agg(F.percentile("mci_per_kg", 0.5, F.col("n")).alias("site_median"))
    distance = F.abs(F.col("mci_per_kg") - F.col("site_median"))
    ranges = (
        values.withColumnRenamed("site", "value_site")
        .join(medians, F.col("value_site").eqNullSafe(F.col("site")))
        .groupBy("site", "site_median")
        .agg(F.percentile(distance, 0.5, F.col("n")).alias("site_deviation"))
    )
    found = doses.join(ranges, F.col(SITE).eqNullSafe(F.col("site"))).where(distance > deviations * F.col("site_deviation"))
    return found.select(*columns, "mci_per_kg", "site_median", "site_deviation")


def exam_open_release(spark: SparkSession, data_dir: str, min_patients: int = 5) -> DataFrame:
    """Exams as open data in which year, sex, age band and site never single out a patient.

    Exams alike in these four values are published only if at least ``min_patients`` different
    patients have them. The release is a table of its own.
    """
    values = ["num_repeticao", "tipo_esforco", exams.ACTIVITY, "atividade_mci_repouso"]
    found = distinct_exams(spark, data_dir, [exams.PATIENT, exams.EXAM_DATE, "sexo", "idade", SITE, *values])
    traits = {
        "exam_year": year_of(iso_date(exams.EXAM_DATE)),
        "sexo": F.upper(F.trim("sexo")),
        "age_band": (F.floor(F.col("idade") / 10) * 10).cast("int"),
        SITE: F.col(SITE),
    }
    described = found.select(exams.PATIENT, *(value.alias(name) for name, value in traits.items()), *values)
    groups = described.groupBy(*(F.col(name).alias(f"group_{name}") for name in traits)).agg(F.count_distinct(exams.PATIENT).alias("n_patients"))
    same = [F.col(name).eqNullSafe(F.col(f"group_{name}")) for name in traits]
    release = described.join(groups.where(F.col("n_patients") >= min_patients), same, "left_semi").select(*traits, *values)
    table = VersionedTable(spark, fresh_folder(spark, "release") + "/exams")
    table.write(release)
    return table.read()


def exam_names_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver exam with the name that the registry held for its patient when its day ended.

    Each name holds until the patient's next one, so an exam matches one period at most, and a
    patient with very many exams is joined to few rows.
    """
    given = names_given(spark, data_dir)
    until = F.lead("at").over(Window.partitionBy("id").orderBy("at"))
    periods = given.select("id", "name", F.col("at").alias("named_at"), F.unix_micros("at").alias("begins"), F.unix_micros(until).alias("ends"))
    silver = exams.to_silver(exam_jobs.exam_export(spark, data_dir))
    dated = silver.select(exams.ACCESSION, exams.PATIENT, SITE, iso_date(exams.EXAM_DATE).alias("exam_date"))
    day_end = (F.unix_date("exam_date").cast("bigint") + 1) * 86_400_000_000
    held = (F.col(exams.PATIENT) == F.col("id")) & (F.col("begins") < day_end) & (F.col("ends").isNull() | (F.col("ends") >= day_end))
    return dated.join(periods, held, "left").select(exams.ACCESSION, exams.PATIENT, SITE, "exam_date", "name", "named_at")


def layer_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each layer, rows that share an accession number or whose patient is not registered.

    The results are stored with the layer's version, beside those of its row rules.
    """
    registry = read_parquet(spark, f"{data_dir.rstrip('/')}/patient_roster.parquet")
    rules = [
        quality.NoValueTwice("accession_unique", f"upper(trim({exams.ACCESSION}))"),
        quality.OccursIn("patient_registered", exams.PATIENT, registry, "id"),
    ]
    checked = []
    for layer, table in exam_jobs.stored_layers(spark, data_dir, "integrity").by_layer().items():
        results = quality.validate_across_rows(table.read(), layer, rules)
        checked.append(table.record_quality(table.commit_at().version, results))
    return checked[0].unionByName(checked[1]).unionByName(checked[2])
