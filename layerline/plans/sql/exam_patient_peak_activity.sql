WITH kept AS (
  SELECT DISTINCT * EXCLUDE (indice), regexp_replace(data_exame, '^\s+|\s+$', '', 'g') AS day_text FROM exam_raw
  WHERE num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco)
), dated AS (
  SELECT id_paciente, try_cast(day_text AS DATE) AS day,
         CASE WHEN atividade_mci_esforco > 100 THEN atividade_mci_esforco / 37 ELSE atividade_mci_esforco END
         + CASE WHEN atividade_mci_repouso IS NULL OR isnan(atividade_mci_repouso) THEN 0 ELSE atividade_mci_repouso END AS activity
  FROM kept WHERE regexp_matches(day_text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') AND try_cast(day_text AS DATE) IS NOT NULL
), daily AS (
  SELECT id_paciente, day, sum(activity) AS activity, count(*) AS n FROM dated GROUP BY ALL
), moving AS (
  SELECT *, sum(activity) OVER (PARTITION BY id_paciente ORDER BY day RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW) AS total FROM daily
)
SELECT id_paciente, CAST(sum(n) AS BIGINT) AS n_exams, max(total) AS peak_activity_mci, first(day ORDER BY round(total, 6) DESC, day) AS peak_end FROM moving GROUP BY id_paciente
