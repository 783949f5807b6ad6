WITH given AS (
  SELECT id, updated_at AS moment, 0 AS change, NULL AS batch_id, name FROM patient_roster
  UNION ALL SELECT id, sent_at, 1, batch_id, name FROM roster_changes WHERE id IS NOT NULL
), dated AS (
  SELECT *, row_number() OVER () AS exam, CASE WHEN regexp_matches(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
          AND CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER) >= 1
     THEN try_cast(printf('%04d-%02d-%02d',
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 2) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 3) AS INTEGER)) AS DATE) END AS exam_date
  FROM exam_raw WHERE num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco)
)
SELECT num_exame, id_paciente, unidade, exam_date, name, moment AS named_at
FROM dated LEFT JOIN given ON id = id_paciente AND epoch_us(moment) < epoch_us(CAST(exam_date + 1 AS TIMESTAMP))
QUALIFY row_number() OVER (PARTITION BY exam ORDER BY moment DESC NULLS LAST, change DESC, batch_id DESC NULLS LAST, name DESC NULLS LAST) = 1
