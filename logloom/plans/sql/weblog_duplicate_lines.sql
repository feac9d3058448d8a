SELECT day, value, count(*) AS copies FROM weblog_lines GROUP BY day, value HAVING count(*) > 1
