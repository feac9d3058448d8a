WITH {{load_weblog}},
days AS (SELECT DISTINCT day FROM log),
last_day AS (SELECT max(day) AS d FROM days),
per_day AS (
  SELECT f.day, count(*) AS new_users,
         count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM active x
           WHERE x.uid = f.uid
             AND x.day = strftime(CAST(f.day AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d'))) AS retained
  FROM fresh f WHERE f.uid IS NOT NULL GROUP BY f.day
)
SELECT d.day, coalesce(p.new_users, 0) AS new_users, coalesce(p.retained, 0) AS retained,
       CASE WHEN coalesce(p.new_users, 0) > 0 THEN p.retained / p.new_users END AS rate
FROM days d LEFT JOIN per_day p USING (day)
WHERE d.day < (SELECT d FROM last_day)
