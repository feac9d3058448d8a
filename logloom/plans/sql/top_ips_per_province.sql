WITH {{split_rules}}, {{split_access}},
counts AS (SELECT province, ip_num, count(*) AS cnts FROM labelled GROUP BY province, ip_num)
SELECT * FROM (
  SELECT province, ip_num, cnts,
         CAST(row_number() OVER (PARTITION BY province ORDER BY cnts DESC, ip_num) AS BIGINT) AS rk
  FROM counts
) WHERE rk <= 3
