WITH {{split_visits}}
SELECT * FROM (
  SELECT subject, teacher, cnts,
         CAST(row_number() OVER (PARTITION BY subject ORDER BY cnts DESC, teacher) AS BIGINT) AS rk
  FROM pair_counts
) WHERE rk <= 2
