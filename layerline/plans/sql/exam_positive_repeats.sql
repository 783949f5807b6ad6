SELECT * FROM exam_raw WHERE num_repeticao > 0
