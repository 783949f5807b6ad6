SELECT id_paciente, data_exame FROM exam_raw
