SELECT * FROM exam_raw
