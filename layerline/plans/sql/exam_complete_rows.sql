SELECT * FROM exam_raw
WHERE id_paciente IS NOT NULL AND num_repeticao IS NOT NULL AND hora_injecao_repouso IS NOT NULL
  AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco)
