SELECT sex, avg(age) AS ageavg FROM students GROUP BY sex
