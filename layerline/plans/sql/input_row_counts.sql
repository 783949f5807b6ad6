SELECT 'exam_raw' AS table_name, count(*) AS n_rows FROM exam_raw
UNION ALL
SELECT 'exam_feed' AS table_name, count(*) AS n_rows FROM exam_feed
UNION ALL
SELECT 'patient_roster' AS table_name, count(*) AS n_rows FROM patient_roster
UNION ALL
SELECT 'roster_changes' AS table_name, count(*) AS n_rows FROM roster_changes
UNION ALL
SELECT 'roster_ops' AS table_name, count(*) AS n_rows FROM roster_ops
UNION ALL
SELECT 'quality_rules' AS table_name, count(*) AS n_rows FROM quality_rules
