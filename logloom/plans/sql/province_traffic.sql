WITH {{split_rules}}, {{split_access}}
SELECT province, count(*) AS cnts FROM labelled GROUP BY province
