SELECT id, name, birth_date,
       CASE WHEN sex = 'f' THEN 'F' ELSE sex END AS sex,
       CASE WHEN sex = 'f' THEN site || '-' || sex ELSE site END AS site,
       updated_at
FROM patient_roster
