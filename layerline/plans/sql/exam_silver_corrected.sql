WITH msg AS (
  SELECT "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt FROM export_feed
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
), latest AS (
  SELECT *, upper(trim(num_exame)) AS accession FROM records WHERE num_exame IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(trim(num_exame)) ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
), corrected AS (
  SELECT coalesce(m.id_paciente, e.id_paciente) AS id_paciente, coalesce(m.data_exame, e.data_exame) AS data_exame,
         coalesce(m.num_repeticao, e.num_repeticao) AS num_repeticao, coalesce(m.hora_injecao_repouso, e.hora_injecao_repouso) AS hora_injecao_repouso,
         coalesce(m.atividade_mci_esforco, e.atividade_mci_esforco) AS atividade_mci_esforco, e.num_exame, coalesce(m.unidade, e.unidade) AS unidade,
         sexo, idade, peso_kg, glicemia_mg_dl, tipo_esforco, hora_injecao_esforco, coalesce(m.atividade_mci_repouso, e.atividade_mci_repouso) AS atividade_mci_repouso, laudo
  FROM exam_raw e LEFT JOIN latest m ON m.accession = upper(trim(e.num_exame))
  UNION ALL
  SELECT id_paciente, data_exame, num_repeticao, hora_injecao_repouso, atividade_mci_esforco, accession, unidade,
         NULL, NULL, NULL, NULL, NULL, NULL, atividade_mci_repouso, NULL
  FROM latest WHERE NOT EXISTS (SELECT 1 FROM exam_raw WHERE upper(trim(exam_raw.num_exame)) = latest.accession)
)
SELECT * FROM corrected WHERE num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco)
