WITH silver AS (SELECT * FROM exam_raw WHERE num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco))
SELECT 'bronze' AS layer, 0 AS version, (SELECT count(*) FROM exam_raw) AS rows_in,
       (SELECT count(*) FROM exam_raw) AS rows_out, 'OK' AS status
UNION ALL
SELECT 'silver', 0, (SELECT count(*) FROM exam_raw), (SELECT count(*) FROM silver), 'OK'
UNION ALL
SELECT 'gold', 0, (SELECT count(*) FROM silver), (SELECT count(*) FROM silver), 'OK'
