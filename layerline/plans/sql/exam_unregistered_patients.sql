SELECT id_paciente, count(*) AS n_exams
FROM exam_raw e
WHERE num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL
  AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco)
  AND NOT EXISTS (SELECT 1 FROM patient_roster r WHERE r.id = e.id_paciente)
GROUP BY id_paciente
