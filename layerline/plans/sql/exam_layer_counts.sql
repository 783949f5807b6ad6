WITH silver AS (
  SELECT * FROM exam_raw WHERE num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco)
)
SELECT 'bronze' AS layer, (SELECT count(*) FROM exam_raw) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT id_paciente FROM exam_raw)) AS n_entities
UNION ALL
SELECT 'silver', (SELECT count(*) FROM silver),
       (SELECT count(*) FROM (SELECT DISTINCT id_paciente FROM silver))
