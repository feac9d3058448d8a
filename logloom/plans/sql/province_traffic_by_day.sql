WITH {{split_rules}}, {{split_access}}
SELECT substr(f[1], 1, 4) || '-' || substr(f[1], 5, 2) || '-' || substr(f[1], 7, 2) AS day, province,
       count(*) AS cnts
FROM labelled GROUP BY ALL
