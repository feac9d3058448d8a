WITH {{split_rules}}, {{split_access}},
marked AS (
  SELECT line_id, ip, CASE WHEN ip = lag(ip) OVER (ORDER BY line_id) THEN 0 ELSE 1 END AS new FROM access_parsed
),
runs AS (SELECT *, sum(new) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS run_no FROM marked)
SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, ip, count(*) AS lines
FROM runs WHERE ip IS NOT NULL GROUP BY run_no, ip HAVING count(*) >= 2
