SELECT c.batch_id, c.id, count(*) AS n_source_rows
FROM roster_changes c JOIN patient_roster t ON t.id = c.id
GROUP BY c.batch_id, c.id HAVING count(*) >= 2
