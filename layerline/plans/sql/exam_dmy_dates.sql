WITH d AS (SELECT DISTINCT data_exame FROM exam_raw),
p AS (SELECT data_exame, CASE WHEN regexp_matches(data_exame, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
          AND CAST(split_part(data_exame, '/', 3) AS INTEGER) >= 1
     THEN try_cast(printf('%04d-%02d-%02d',
            CAST(split_part(data_exame, '/', 3) AS INTEGER),
            CAST(split_part(data_exame, '/', 2) AS INTEGER),
            CAST(split_part(data_exame, '/', 1) AS INTEGER)) AS DATE) END AS day FROM d)
SELECT data_exame, CAST(year(day) AS INTEGER) AS "ANO", CAST(month(day) AS INTEGER) AS "MES" FROM p
