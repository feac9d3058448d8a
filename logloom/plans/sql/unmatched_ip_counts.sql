WITH {{split_rules}}, {{split_access}}
SELECT ip_num, count(*) AS cnts FROM points p
WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE p.ip_num BETWEEN r.ip_start AND r.ip_end)
GROUP BY ip_num
