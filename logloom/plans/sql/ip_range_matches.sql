WITH {{split_rules}}, {{split_access}}
SELECT p.line_id, p.ip_num, r.ip_start, r.ip_end, r.province
FROM points p LEFT JOIN rules r ON p.ip_num BETWEEN r.ip_start AND r.ip_end
