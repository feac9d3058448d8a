SELECT student_id, 'hello ' || name || ' welcome' AS decorated FROM students
