WITH {{split_rules}}, {{split_access}}
SELECT r.province, count(*) AS cnts
FROM points p LEFT JOIN rules r ON p.ip_num BETWEEN r.ip_start AND r.ip_end
GROUP BY r.province
