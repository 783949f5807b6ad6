WITH latest AS (
  SELECT * FROM roster_changes WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, batch_id DESC, name DESC NULLS LAST) = 1
)
SELECT coalesce(t.id, s.id) AS id, CASE WHEN s.id IS NULL THEN t.name ELSE s.name END AS name, birth_date, sex, site,
       greatest(t.updated_at, s.sent_at) AS updated_at
FROM patient_roster t FULL JOIN latest s ON t.id = s.id
