WITH {{split_visits}}
SELECT subject, sum(cnts)::BIGINT AS visits, count(*) AS teachers,
       sum(cnts) / (SELECT sum(cnts) FROM pair_counts) AS share
FROM pair_counts GROUP BY subject
