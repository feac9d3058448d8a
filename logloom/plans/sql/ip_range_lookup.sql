WITH {{split_rules}}, {{split_access}}
SELECT line_id, ip_num, province FROM labelled
