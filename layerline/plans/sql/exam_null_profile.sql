SELECT 'indice' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE indice IS NULL) AS n_null, 0 AS n_nan, 0 AS n_empty FROM exam_raw
UNION ALL
SELECT 'id_paciente' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE id_paciente IS NULL) AS n_null, 0 AS n_nan, 0 AS n_empty FROM exam_raw
UNION ALL
SELECT 'data_exame' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE data_exame IS NULL) AS n_null, 0 AS n_nan, count(*) FILTER (WHERE data_exame = '') AS n_empty FROM exam_raw
UNION ALL
SELECT 'num_repeticao' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE num_repeticao IS NULL) AS n_null, 0 AS n_nan, 0 AS n_empty FROM exam_raw
UNION ALL
SELECT 'hora_injecao_repouso' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE hora_injecao_repouso IS NULL) AS n_null, 0 AS n_nan, count(*) FILTER (WHERE hora_injecao_repouso = '') AS n_empty FROM exam_raw
UNION ALL
SELECT 'atividade_mci_esforco' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE atividade_mci_esforco IS NULL) AS n_null, count(*) FILTER (WHERE isnan(atividade_mci_esforco)) AS n_nan, 0 AS n_empty FROM exam_raw
UNION ALL
SELECT 'num_exame' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE num_exame IS NULL) AS n_null, 0 AS n_nan, count(*) FILTER (WHERE num_exame = '') AS n_empty FROM exam_raw
UNION ALL
SELECT 'unidade' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE unidade IS NULL) AS n_null, 0 AS n_nan, count(*) FILTER (WHERE unidade = '') AS n_empty FROM exam_raw
UNION ALL
SELECT 'sexo' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE sexo IS NULL) AS n_null, 0 AS n_nan, count(*) FILTER (WHERE sexo = '') AS n_empty FROM exam_raw
UNION ALL
SELECT 'idade' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE idade IS NULL) AS n_null, 0 AS n_nan, 0 AS n_empty FROM exam_raw
UNION ALL
SELECT 'peso_kg' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE peso_kg IS NULL) AS n_null, count(*) FILTER (WHERE isnan(peso_kg)) AS n_nan, 0 AS n_empty FROM exam_raw
UNION ALL
SELECT 'glicemia_mg_dl' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE glicemia_mg_dl IS NULL) AS n_null, 0 AS n_nan, 0 AS n_empty FROM exam_raw
UNION ALL
SELECT 'tipo_esforco' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE tipo_esforco IS NULL) AS n_null, 0 AS n_nan, count(*) FILTER (WHERE tipo_esforco = '') AS n_empty FROM exam_raw
UNION ALL
SELECT 'hora_injecao_esforco' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE hora_injecao_esforco IS NULL) AS n_null, 0 AS n_nan, count(*) FILTER (WHERE hora_injecao_esforco = '') AS n_empty FROM exam_raw
UNION ALL
SELECT 'atividade_mci_repouso' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE atividade_mci_repouso IS NULL) AS n_null, count(*) FILTER (WHERE isnan(atividade_mci_repouso)) AS n_nan, 0 AS n_empty FROM exam_raw
UNION ALL
SELECT 'laudo' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE laudo IS NULL) AS n_null, 0 AS n_nan, count(*) FILTER (WHERE laudo = '') AS n_empty FROM exam_raw
