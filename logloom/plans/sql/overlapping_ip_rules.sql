WITH {{split_rules}}
SELECT a.rule_no AS rule_no_a, b.rule_no AS rule_no_b
FROM parsed_rules a JOIN parsed_rules b
  ON a.rule_no < b.rule_no AND a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
WHERE NOT (a.ip_start = b.ip_start AND a.ip_end = b.ip_end AND a.province = b.province)
