WITH {{split_rules}}, {{split_access}}
SELECT line_id, value, CASE WHEN len(f) < 2 THEN 'no_ip_field' ELSE 'bad_ip' END AS reason
FROM access_parsed WHERE ip_num IS NULL
