WITH r AS (SELECT CASE WHEN num_repeticao IS NULL OR NOT num_repeticao > 0 THEN 'repeat_count'
            WHEN id_paciente IS NULL THEN 'missing_patient'
            WHEN hora_injecao_repouso IS NULL THEN 'missing_rest_time'
            WHEN atividade_mci_esforco IS NULL OR isnan(atividade_mci_esforco) THEN 'missing_activity' END AS reason FROM exam_raw),
reasons(reason) AS (VALUES ('repeat_count'), ('missing_patient'), ('missing_rest_time'), ('missing_activity'))
SELECT reasons.reason, count(r.reason) AS n_rows
FROM reasons LEFT JOIN r ON r.reason = reasons.reason GROUP BY reasons.reason
