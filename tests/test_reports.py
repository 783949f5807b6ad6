"""Jobs whose result is not a fixed table: previews, estimates and rule validation."""

import duckdb

from layerline.plans import exam_jobs

SILVER = (
    "num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL "
    "AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco)"
)


def con_for(data_dir):
    con = duckdb.connect()
    for t in ["exam_raw", "quality_rules"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def test_preview_takes_the_smallest_indices(spark, small_dir):
    got = sorted(r.indice for r in exam_jobs.exam_preview(spark, small_dir).collect())
    want = [r[0] for r in con_for(small_dir).execute("SELECT indice FROM exam_raw ORDER BY indice LIMIT 20").fetchall()]
    assert got == want


def test_patient_estimates_within_five_percent(spark, small_dir):
    con = con_for(small_dir)
    exact = {
        "bronze": con.execute("SELECT count(*) FROM (SELECT DISTINCT id_paciente FROM exam_raw)").fetchone()[0],
        "silver": con.execute(f"SELECT count(*) FROM (SELECT DISTINCT id_paciente FROM exam_raw WHERE {SILVER})").fetchone()[0],
    }
    exact["gold"] = exact["silver"]
    got = {r.layer: r.n_entities_approx for r in exam_jobs.exam_layer_patients_estimate(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for layer, n in exact.items():
        assert abs(got[layer] - n) <= 0.05 * n


def test_layer_validation_counts_failures_per_rule(spark, small_dir):
    con = con_for(small_dir)
    con.execute(f"CREATE VIEW bronze AS SELECT * FROM exam_raw")
    con.execute(f"CREATE VIEW silver AS SELECT * EXCLUDE (indice) FROM exam_raw WHERE {SILVER}")
    iso = (
        "CASE WHEN regexp_matches(trim(data_exame), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') "
        "THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(trim(data_exame), '-', 1) AS INT), "
        "CAST(split_part(trim(data_exame), '-', 2) AS INT), CAST(split_part(trim(data_exame), '-', 3) AS INT)) AS DATE) END"
    )
    con.execute(f'CREATE VIEW gold AS SELECT *, CAST(year({iso}) AS INT) AS "ANO", CAST(month({iso}) AS INT) AS "MES" FROM silver')
    want = {}
    for rule_id, layer, check in con.execute("SELECT rule_id, layer, check_sql FROM quality_rules").fetchall():
        check = check.replace("`", '"')
        n = con.execute(f"SELECT count(*) FILTER (WHERE ({check}) IS NOT TRUE) FROM {layer}").fetchone()[0]
        want[(layer, rule_id)] = (n, n == 0)
    for layer in ["bronze", "silver", "gold"]:
        want[(layer, "non_empty")] = (0, True)
    got = {(r.layer, r.rule_id): (r.n_failed, r.passed) for r in exam_jobs.exam_layer_validation(spark, small_dir).collect()}
    assert got == want


def test_command_line_runs_a_job(spark, small_dir, capsys):
    from layerline.__main__ import _jobs, main

    assert {"exam_layer_quality", "registry_replay", "feed_gold_upserts"} <= set(_jobs())
    assert main(["job", "exam_patient_count", small_dir]) == 0
    assert "n_patients" in capsys.readouterr().out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_rows_shuffle_digests_not_rows(spark, small_dir):
    plan = _plan(exam_jobs.exam_duplicate_rows(spark, small_dir))
    assert "hashpartitioning(_content" in plan
    assert "hashpartitioning(laudo" not in plan and "hashpartitioning(indice, id_paciente" not in plan


def test_latest_record_is_an_aggregation_not_a_window(spark, small_dir):
    from layerline.plans import feed_jobs

    plan = _plan(feed_jobs.feed_latest_records(spark, small_dir))
    assert "max_by" in plan and "partial_max_by" in plan
    assert "Window" not in plan


def test_patient_estimates_shuffle_no_values(spark, small_dir):
    plan = _plan(exam_jobs.exam_layer_patients_estimate(spark, small_dir))
    assert "approx_count_distinct" in plan and "hashpartitioning" not in plan
