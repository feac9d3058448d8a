WITH {{split_rules}}, {{split_access}}
SELECT province, count(DISTINCT ip_num) AS ips FROM labelled GROUP BY province
