WITH {{split_rules}}, {{split_access}}
SELECT ip, count(*) AS cnts FROM access_parsed GROUP BY ip
