WITH {{split_rules}}
SELECT rule_no, ip_start, ip_end, province FROM parsed_rules
