SELECT * FROM patient_roster WHERE site = 'U01'
