WITH {{split_roster}},
typed AS (
  SELECT line_id, f[1] AS name, CAST(f[2] AS INTEGER) AS age, CAST(f[3] AS INTEGER) AS score
  FROM roster WHERE valid
)
SELECT line_id, name, age, score,
       CAST(row_number() OVER (ORDER BY age, score DESC, name, line_id) AS BIGINT) AS pos
FROM typed
