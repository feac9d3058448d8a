WITH {{split_roster}}
SELECT line_id,
       CASE WHEN valid THEN f[1] END AS name,
       CASE WHEN valid THEN CAST(f[2] AS INTEGER) END AS age,
       CASE WHEN valid THEN CAST(f[3] AS INTEGER) END AS score,
       coalesce(valid, false) AS valid
FROM roster
