WITH {{split_visits}}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY cnts DESC, subject, teacher) AS BIGINT) AS pos, subject, teacher, cnts
  FROM pair_counts
) WHERE pos <= 10
