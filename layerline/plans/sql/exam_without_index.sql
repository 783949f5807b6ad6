SELECT * EXCLUDE (indice) FROM exam_raw
