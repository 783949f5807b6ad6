WITH m AS (SELECT value, "partition", "offset", "timestamp" FROM exam_feed WHERE value IS NOT NULL),
f AS (
  SELECT value, "partition" AS first_partition, "offset" AS first_offset FROM m
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1
)
SELECT m."partition", m."offset", f.first_partition, f.first_offset
FROM m JOIN f USING (value)
WHERE NOT (m."partition" = f.first_partition AND m."offset" = f.first_offset)
