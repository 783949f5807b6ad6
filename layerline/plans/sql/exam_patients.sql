SELECT DISTINCT id_paciente FROM exam_raw
