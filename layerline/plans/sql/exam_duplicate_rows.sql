WITH whole AS (SELECT indice, id_paciente, data_exame, num_repeticao, hora_injecao_repouso, atividade_mci_esforco, num_exame, unidade, sexo, idade, peso_kg, glicemia_mg_dl, tipo_esforco, hora_injecao_esforco, atividade_mci_repouso, laudo, count(*) AS n FROM exam_raw GROUP BY ALL)
SELECT (SELECT count(*) FROM exam_raw) AS n_rows,
       (SELECT count(*) FROM whole) AS n_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT id_paciente, data_exame, num_repeticao, hora_injecao_repouso, atividade_mci_esforco, num_exame, unidade, sexo, idade, peso_kg, glicemia_mg_dl, tipo_esforco, hora_injecao_esforco, atividade_mci_repouso, laudo FROM exam_raw)) AS n_distinct_content,
       (SELECT count(*) FROM whole WHERE n > 1) AS n_repeated_groups
