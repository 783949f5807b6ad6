SELECT CAST(row_number() OVER () AS INTEGER) AS position,
       column_name,
       CASE column_type
         WHEN 'BIGINT' THEN 'bigint'
         WHEN 'INTEGER' THEN 'int'
         WHEN 'VARCHAR' THEN 'string'
         WHEN 'DOUBLE' THEN 'double'
         ELSE lower(column_type)
       END AS data_type,
       true AS nullable
FROM (DESCRIBE exam_raw)
