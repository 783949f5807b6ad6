WITH given AS (
  SELECT id, updated_at AS moment, 0 AS change, NULL AS batch_id, name FROM patient_roster
  UNION ALL SELECT id, sent_at, 1, batch_id, name FROM roster_changes WHERE id IS NOT NULL
), names AS (
  SELECT id, moment, name FROM given
  QUALIFY row_number() OVER (PARTITION BY id, moment ORDER BY change DESC, batch_id DESC NULLS LAST, name DESC NULLS LAST) = 1
), periods AS (
  SELECT * FROM names
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY moment) = 1 OR name IS DISTINCT FROM lag(name) OVER (PARTITION BY id ORDER BY moment)
)
SELECT id, name, moment AS valid_from, lead(moment) OVER (PARTITION BY id ORDER BY moment) AS valid_to FROM periods
