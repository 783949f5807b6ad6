WITH silver AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
          AND CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER) >= 1
     THEN try_cast(printf('%04d-%02d-%02d',
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 2) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 3) AS INTEGER)) AS DATE) END AS exam_day
  FROM exam_raw
  WHERE num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL
    AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco)
)
SELECT id_paciente, count(*) AS n_exams, min(exam_day) AS first_exam, max(exam_day) AS last_exam,
       count(DISTINCT unidade) AS n_sites
FROM silver GROUP BY id_paciente
