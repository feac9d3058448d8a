WITH {{load_weblog}},
counts AS (
  SELECT day, split_part(url, '?', 1) AS path, count(*) AS cnts FROM log WHERE url IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT day, path, cnts, CAST(row_number() OVER (PARTITION BY day ORDER BY cnts DESC, path) AS BIGINT) AS rk
  FROM counts
) WHERE rk <= 3
