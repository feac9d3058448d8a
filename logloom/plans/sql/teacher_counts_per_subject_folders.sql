WITH {{split_visits}}
SELECT subject, teacher, cnts,
       CAST(row_number() OVER (PARTITION BY subject ORDER BY cnts DESC, teacher) AS BIGINT) AS pos
FROM pair_counts
