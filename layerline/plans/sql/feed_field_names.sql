WITH msg AS (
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
, names AS (SELECT DISTINCT unnest(json_keys(txt)) AS raw_name FROM kinds WHERE valid_json AND json_type(txt) = 'OBJECT')
SELECT raw_name,
       replace(replace(replace(replace(replace(raw_name, ' ', '_'), '/', '_'), '(', ''), ')', ''), 'º', '_num') AS clean_name
FROM names
