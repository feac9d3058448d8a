SELECT s.student_id, s.home_code, coalesce(c.name, '未知') AS name
FROM students s LEFT JOIN code_names c ON s.home_code = c.code
