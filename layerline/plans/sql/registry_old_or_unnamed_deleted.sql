SELECT * FROM patient_roster
WHERE (birth_date < DATE '1930-01-01' OR name IS NULL) IS NOT TRUE
