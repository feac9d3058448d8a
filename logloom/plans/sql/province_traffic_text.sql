WITH {{split_rules}}, {{split_access}},
counts AS (SELECT province, count(*) AS cnts FROM labelled GROUP BY province)
SELECT row_number() OVER (ORDER BY cnts DESC, province) AS pos, '(' || province || ',' || cnts || ')' AS value FROM counts
