WITH layers AS (
  SELECT 'bronze' AS layer, id_paciente, upper(trim(num_exame)) AS accession FROM exam_raw
  UNION ALL
  SELECT unnest(['silver', 'gold']), id_paciente, upper(trim(num_exame)) FROM exam_raw
  WHERE num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco)
), shared AS (
  SELECT layer, 'accession_unique' AS rule_id, accession IS NOT NULL AND count(*) OVER (PARTITION BY layer, accession) > 1 AS failed FROM layers
  UNION ALL
  SELECT layer, 'patient_registered', id_paciente IS NOT NULL AND id_paciente NOT IN (SELECT id FROM patient_roster) FROM layers
)
SELECT layer, rule_id, count(*) FILTER (failed) AS n_failed, count(*) FILTER (failed) = 0 AS passed FROM shared GROUP BY layer, rule_id
