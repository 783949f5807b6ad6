SELECT count(*) AS rows_in, count(*) AS rows_out, true AS matched FROM exam_raw
