WITH d AS (SELECT DISTINCT data_exame FROM exam_raw)
SELECT data_exame, CAST(month(CASE WHEN regexp_matches(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
          AND CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER) >= 1
     THEN try_cast(printf('%04d-%02d-%02d',
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 1) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 2) AS INTEGER),
            CAST(split_part(regexp_replace(data_exame, '^\s+|\s+$', '', 'g'), '-', 3) AS INTEGER)) AS DATE) END) AS INTEGER) AS "MES" FROM d
