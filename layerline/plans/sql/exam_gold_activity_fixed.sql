WITH silver AS (
  SELECT * EXCLUDE (indice) FROM exam_raw
  WHERE num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco)
), dated AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
          AND CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER) >= 1
     THEN try_cast(printf('%04d-%02d-%02d',
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 2) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 3) AS INTEGER)) AS DATE) END AS exam_day FROM silver
), gold AS (
  SELECT id_paciente, data_exame, num_repeticao, hora_injecao_repouso, atividade_mci_esforco, num_exame, unidade, sexo, idade, peso_kg, glicemia_mg_dl, tipo_esforco, hora_injecao_esforco, atividade_mci_repouso, laudo,
         CAST(year(exam_day) AS INTEGER) AS "ANO", CAST(month(exam_day) AS INTEGER) AS "MES"
  FROM dated
)
SELECT * REPLACE (CASE WHEN atividade_mci_esforco > 100 THEN atividade_mci_esforco / 37
                       ELSE atividade_mci_esforco END AS atividade_mci_esforco)
FROM gold
