SELECT * FROM patient_roster
