WITH {{split_rules}}, {{split_access}},
counts AS (SELECT province, count(*) AS cnts FROM labelled GROUP BY province)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY cnts DESC, province) AS BIGINT) AS pos, province, cnts FROM counts
) WHERE pos <= 20
