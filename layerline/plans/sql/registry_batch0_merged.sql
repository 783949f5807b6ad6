WITH src AS (SELECT id, name FROM roster_changes WHERE batch_id = 0)
SELECT t.id, CASE WHEN s.id IS NOT NULL THEN s.name ELSE t.name END AS name,
       t.birth_date, t.sex, t.site, t.updated_at
FROM patient_roster t LEFT JOIN src s ON s.id = t.id
UNION ALL
SELECT s.id, s.name, NULL::DATE, NULL::VARCHAR, NULL::VARCHAR, NULL::TIMESTAMPTZ
FROM src s WHERE NOT EXISTS (SELECT 1 FROM patient_roster t WHERE t.id = s.id)
