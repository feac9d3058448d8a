SELECT coalesce(c.name, '未知') AS name, count(*) AS students
FROM students s LEFT JOIN code_names c ON s.home_code = c.code
GROUP BY 1
