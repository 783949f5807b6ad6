WITH dated AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
          AND CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER) >= 1
     THEN try_cast(printf('%04d-%02d-%02d',
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 2) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 3) AS INTEGER)) AS DATE) END AS exam_day
  FROM (SELECT DISTINCT * EXCLUDE (indice) FROM exam_raw)
  WHERE num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco)
), described AS (
  SELECT id_paciente, CAST(year(exam_day) AS INTEGER) AS exam_year, upper(trim(sexo)) AS sexo,
         CAST(floor(idade / 10.0) * 10 AS INTEGER) AS age_band, unidade, num_repeticao, tipo_esforco, atividade_mci_esforco, atividade_mci_repouso
  FROM dated
)
SELECT exam_year, sexo, age_band, unidade, num_repeticao, tipo_esforco, atividade_mci_esforco, atividade_mci_repouso FROM described d
WHERE (SELECT count(DISTINCT id_paciente) FROM described o
       WHERE o.exam_year IS NOT DISTINCT FROM d.exam_year AND o.sexo IS NOT DISTINCT FROM d.sexo
         AND o.age_band IS NOT DISTINCT FROM d.age_band AND o.unidade IS NOT DISTINCT FROM d.unidade) >= 5
