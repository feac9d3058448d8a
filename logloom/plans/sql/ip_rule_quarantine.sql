WITH {{split_rules}}
SELECT rule_no, value FROM ip_rule_lines
WHERE rule_no NOT IN (SELECT rule_no FROM parsed_rules)
