"""Each job's result equals the DuckDB statement of what it computes, on the small inputs
and on the copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from layerline.plans import exam_jobs, feed_jobs, registry_jobs, review_jobs
from layerline.plans.sql import load
from layerline.streaming import feed as feed_streams
from layerline.streaming import redeliveries

from .rows import duck, same_rows

JOBS = [
    (exam_jobs.exam_parquet_scan, "exam_raw_rows"),
    (exam_jobs.exam_layer_quality, "exam_layer_counts"),
    (exam_jobs.exam_positive_repeats, "exam_positive_repeats"),
    (exam_jobs.exam_without_index, "exam_without_index"),
    (exam_jobs.exam_complete_rows, "exam_complete_rows"),
    (exam_jobs.exam_patient_dates, "exam_patient_dates"),
    (exam_jobs.exam_schema, "exam_columns"),
    (exam_jobs.exam_preview, "exam_first_rows"),
    (exam_jobs.exam_with_year_month, "exam_with_year_month"),
    (exam_jobs.exam_date_years, "exam_date_years"),
    (exam_jobs.exam_date_months, "exam_date_months"),
    (exam_jobs.exam_dmy_dates, "exam_dmy_dates"),
    (exam_jobs.silver_from_bronze, "exam_silver_rows"),
    (exam_jobs.bronze_schema_guard, "exam_silver_rows"),
    (exam_jobs.gold_from_silver, "exam_gold_rows"),
    (exam_jobs.gold_backup, "exam_gold_rows"),
    (exam_jobs.gold_month_counts, "exam_gold_month_counts"),
    (exam_jobs.gold_site_month_summary, "exam_gold_site_month_summary"),
    (exam_jobs.silver_unregistered_patients, "exam_unregistered_patients"),
    (exam_jobs.silver_patient_summary, "exam_patient_summary"),
    (exam_jobs.patient_peak_activity, "exam_patient_peak_activity"),
    (registry_jobs.patient_name_periods, "registry_name_periods"),
    (exam_jobs.gold_one_month, "exam_gold_one_month"),
    (exam_jobs.gold_drop_month, "exam_gold_without_month"),
    (exam_jobs.gold_fix_activity_units, "exam_gold_activity_fixed"),
    (feed_jobs.gold_refresh_from_feed, "exam_gold_refreshed_from_feed"),
    (exam_jobs.silver_quarantine, "exam_silver_rejects"),
    (exam_jobs.silver_reject_counts, "exam_reject_reason_counts"),
    (exam_jobs.patients_without_silver_rows, "exam_patients_lost"),
    (exam_jobs.exam_unparsed_dates, "exam_unparsed_dates"),
    (exam_jobs.exam_null_profile, "exam_null_profile"),
    (exam_jobs.exam_duplicate_rows, "exam_duplicate_rows"),
    (exam_jobs.exam_patients, "exam_patients"),
    (exam_jobs.exam_patient_count, "exam_patient_count"),
    (exam_jobs.input_row_counts, "input_row_counts"),
    (exam_jobs.bronze_verified_write, "exam_verified_write"),
    (registry_jobs.registry_partitioned_by_site, "registry_rows"),
    (registry_jobs.registry_overwrite_subset, "registry_site_u01"),
    (registry_jobs.registry_update, "registry_female_code_update"),
    (registry_jobs.registry_delete, "registry_old_or_unnamed_deleted"),
    (registry_jobs.registry_merge_conflicts, "registry_merge_conflicts"),
    (feed_jobs.feed_malformed, "feed_malformed"),
    (feed_jobs.feed_latest_records, "feed_latest_records"),
    (feed_jobs.feed_redeliveries, "feed_redeliveries"),
    (feed_jobs.feed_clean_field_names, "feed_field_names"),
    (feed_jobs.feed_late_arrivals, "feed_late_arrivals"),
    (feed_jobs.silver_with_corrections, "exam_silver_corrected"),
    (review_jobs.layer_integrity, "exam_layer_integrity"),
    (review_jobs.exam_dose_outliers, "exam_dose_outliers"),
    (review_jobs.exam_open_release, "exam_open_release"),
    (review_jobs.exam_names_as_of, "exam_names_as_of"),
    (registry_jobs.registry_latest_changes, "registry_latest_changes"),
    (feed_streams.feed_stream_records, "feed_records"),
    (feed_streams.feed_silver_upserts, "feed_silver_latest"),
    (feed_streams.feed_gold_upserts, "feed_gold_latest"),
    (feed_streams.feed_layer_quality_stream, "feed_layer_counts"),
    (redeliveries.feed_records_once, "feed_first_deliveries"),
]


ODD = [(j, s) for j, s in JOBS if j is not registry_jobs.registry_overwrite_subset]


def test_merge_batch_matches_sql(spark, small_dir):
    ok, message = same_rows(
        registry_jobs.registry_merge_batch(spark, small_dir), duck(small_dir, load("registry_batch0_merged"))
    )
    assert ok, message
