SELECT *, CASE WHEN num_repeticao IS NULL OR NOT num_repeticao > 0 THEN 'repeat_count'
            WHEN id_paciente IS NULL THEN 'missing_patient'
            WHEN hora_injecao_repouso IS NULL THEN 'missing_rest_time'
            WHEN atividade_mci_esforco IS NULL OR isnan(atividade_mci_esforco) THEN 'missing_activity' END AS reject_reason FROM exam_raw WHERE (num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco)) IS NOT TRUE
