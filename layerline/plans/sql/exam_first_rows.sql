SELECT * FROM exam_raw ORDER BY indice LIMIT 20
