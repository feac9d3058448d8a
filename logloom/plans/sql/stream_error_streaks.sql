WITH {{split_rules}}, {{split_access}},
requests AS (
  SELECT line_id, f[2] AS ip, regexp_full_match(f[5], '[45][0-9]{2}') AS failed FROM access_fields WHERE len(f) >= 5
),
runs AS (
  SELECT *, sum(CASE WHEN failed THEN 0 ELSE 1 END) OVER (PARTITION BY ip ORDER BY line_id) AS run_no FROM requests
),
streaks AS (
  SELECT ip, count(*) AS failures, min(line_id) AS first_line_id FROM runs WHERE failed GROUP BY ip, run_no
)
SELECT ip, failures, first_line_id FROM streaks
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY failures DESC, first_line_id) = 1
