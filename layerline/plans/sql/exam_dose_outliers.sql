WITH doses AS (
  SELECT *, atividade_mci_esforco / peso_kg AS mci_per_kg FROM (SELECT DISTINCT * EXCLUDE (indice) FROM exam_raw)
  WHERE num_repeticao > 0 AND id_paciente IS NOT NULL AND hora_injecao_repouso IS NOT NULL AND atividade_mci_esforco IS NOT NULL AND NOT isnan(atividade_mci_esforco)
    AND peso_kg > 0 AND isfinite(peso_kg)
), medians AS (
  SELECT *, median(mci_per_kg) OVER (PARTITION BY unidade) AS site_median FROM doses
), ranges AS (
  SELECT *, median(abs(mci_per_kg - site_median)) OVER (PARTITION BY unidade) AS site_deviation FROM medians
)
SELECT num_exame, id_paciente, data_exame, unidade, atividade_mci_esforco, peso_kg, mci_per_kg, site_median, site_deviation
FROM ranges WHERE abs(mci_per_kg - site_median) > 5 * site_deviation
