"""Jobs over inputs that are folders of files, or that change while a session runs."""

from pyspark.sql import functions as F

from layerline.plans import exam_jobs, feed_jobs, registry_jobs
from layerline.streaming import feed as feed_streams


def copied(spark, source: str, folder: str, name: str, part: int = 0, parts: int = 1) -> None:
    """A part of a table, by hash of its rows, written as a folder of files."""
    rows = spark.read.parquet(f"{source}/{name}.parquet")
    kept = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == part)
    kept.repartition(3).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_streams_read_a_feed_folder_and_not_its_neighbour(spark, small_dir, scratch):
    copied(spark, small_dir, scratch, "exam_feed")
    spark.read.parquet(f"{small_dir}/exam_feed.parquet").write.parquet(f"{scratch}/exam_feed_old.parquet")
    expected = feed_streams.feed_stream_records(spark, small_dir).count()
    assert feed_streams.feed_stream_records(spark, scratch).count() == expected > 0


def test_gold_and_registry_follow_their_inputs(spark, small_dir, scratch):
    for name in ("exam_raw", "patient_roster"):
        copied(spark, small_dir, scratch, name, 0, 2)
    for name in ("roster_ops", "roster_changes"):
        copied(spark, small_dir, scratch, name)
    before = (exam_jobs.gold_fix_activity_units(spark, scratch).count(), registry_jobs.registry_restore_first(spark, scratch).count())
    for name in ("exam_raw", "patient_roster"):
        copied(spark, small_dir, scratch, name, 1, 2)
    after = (exam_jobs.gold_fix_activity_units(spark, scratch).count(), registry_jobs.registry_restore_first(spark, scratch).count())
    assert after[0] > before[0] and after[1] == spark.read.parquet(f"{small_dir}/patient_roster.parquet").count() > before[1]


def test_median_of_an_even_number_of_exams_lies_between_the_middle_two(spark, small_dir, scratch):
    row = spark.read.parquet(f"{small_dir}/exam_raw.parquet").where("num_repeticao > 0 AND hora_injecao_repouso IS NOT NULL AND id_paciente IS NOT NULL").limit(1)
    four = row.drop("atividade_mci_esforco").crossJoin(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "atividade_mci_esforco double"))
    four.write.parquet(f"{scratch}/exam_raw.parquet")
    found = exam_jobs.gold_site_month_summary(spark, scratch).first()
    assert (found.n_exams, found.n_patients, found.median_stress_activity) == (4, 1, 2.5)


def test_differences_between_feed_and_export(spark, small_dir):
    rows = feed_jobs.feed_export_differences(spark, small_dir)
    export = {r.a for r in spark.read.parquet(f"{small_dir}/exam_raw.parquet").select(F.upper(F.trim("num_exame")).alias("a")).collect()}
    found = rows.collect()
    assert found and rows.count() == rows.distinct().count()
    for row in found:
        assert (row.num_exame not in export) == (row.field == "num_exame")
        if row.field != "num_exame":
            assert (row.feed_text, row.feed_number) != (row.export_text, row.export_number)


def test_estimate_over_no_rows_is_zero(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/exam_raw.parquet").limit(0).write.parquet(f"{scratch}/exam_raw.parquet")
    assert {row.n_entities_approx for row in exam_jobs.exam_layer_patients_estimate(spark, scratch).collect()} == {0.0}
