WITH {{split_visits}},
per_value AS (SELECT subject, cnts, min(teacher) AS teacher FROM pair_counts GROUP BY subject, cnts)
SELECT * FROM (
  SELECT subject, teacher, cnts,
         CAST(row_number() OVER (PARTITION BY subject ORDER BY cnts DESC) AS BIGINT) AS rk
  FROM per_value
) WHERE rk <= 2
