WITH {{load_weblog}},
a AS (SELECT day, count(*) AS active FROM active GROUP BY day),
n AS (SELECT day, count(*) AS new_users FROM fresh GROUP BY day)
SELECT a.day, a.active, coalesce(n.new_users, 0) AS new_users, a.active - coalesce(n.new_users, 0) AS returning
FROM a LEFT JOIN n USING (day)
