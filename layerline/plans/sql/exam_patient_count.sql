SELECT count(*) AS n_patients FROM (SELECT DISTINCT id_paciente FROM exam_raw)
