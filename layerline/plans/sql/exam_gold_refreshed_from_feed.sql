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
),
msg AS (
  SELECT "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt FROM exam_feed
), objects AS (
  SELECT *, coalesce(txt IS NOT NULL AND json_valid(txt), false) AS valid_json FROM msg
), kinds AS (
  SELECT *,
    CASE WHEN valid_json AND json_type(txt) = 'OBJECT' THEN
      coalesce(json_type(txt, '$."Nº EXAME"') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(txt, '$."ID PACIENTE"') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
      AND coalesce(json_type(txt, '$."DATA"') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(txt, '$."Nº REPETIÇÃO"') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
      AND coalesce(json_type(txt, '$."HORA INJEÇÃO (Repouso)"') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(txt, '$."ATIVIDADE (mCi) Esforço"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
      AND coalesce(json_type(txt, '$."ATIVIDADE (mCi) Repouso"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
      AND coalesce(json_type(txt, '$."UNIDADE"') IN ('VARCHAR', 'NULL'), true)
    ELSE false END AS well_formed
  FROM objects
), records AS (
  SELECT "partition", "offset", "timestamp",
    json_extract_string(txt, '$."Nº EXAME"') AS num_exame,
    CAST(json_extract_string(txt, '$."ID PACIENTE"') AS BIGINT) AS id_paciente,
    json_extract_string(txt, '$."DATA"') AS data_exame,
    CAST(json_extract_string(txt, '$."Nº REPETIÇÃO"') AS INTEGER) AS num_repeticao,
    json_extract_string(txt, '$."HORA INJEÇÃO (Repouso)"') AS hora_injecao_repouso,
    CAST(json_extract_string(txt, '$."ATIVIDADE (mCi) Esforço"') AS DOUBLE) AS atividade_mci_esforco,
    CAST(json_extract_string(txt, '$."ATIVIDADE (mCi) Repouso"') AS DOUBLE) AS atividade_mci_repouso,
    json_extract_string(txt, '$."UNIDADE"') AS unidade
  FROM kinds WHERE well_formed
)
, latest AS (
  SELECT * FROM records WHERE num_exame IS NOT NULL AND num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL AND atividade_mci_esforco IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY num_exame ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
), fresh AS (
  SELECT id_paciente, data_exame, num_repeticao, hora_injecao_repouso, atividade_mci_esforco, num_exame,
         unidade, NULL::VARCHAR AS sexo, NULL::INTEGER AS idade, NULL::DOUBLE AS peso_kg,
         NULL::INTEGER AS glicemia_mg_dl, NULL::VARCHAR AS tipo_esforco, NULL::VARCHAR AS hora_injecao_esforco,
         atividade_mci_repouso, NULL::VARCHAR AS laudo,
         CAST(year(CASE WHEN regexp_matches(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
          AND CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER) >= 1
     THEN try_cast(printf('%04d-%02d-%02d',
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 2) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 3) AS INTEGER)) AS DATE) END) AS INTEGER) AS "ANO", CAST(month(CASE WHEN regexp_matches(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
          AND CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER) >= 1
     THEN try_cast(printf('%04d-%02d-%02d',
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 2) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 3) AS INTEGER)) AS DATE) END) AS INTEGER) AS "MES"
  FROM latest
), touched AS (SELECT DISTINCT "ANO", "MES" FROM fresh)
SELECT * FROM gold g
WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t."ANO" IS NOT DISTINCT FROM g."ANO" AND t."MES" IS NOT DISTINCT FROM g."MES")
UNION ALL
SELECT * FROM fresh
