WITH {{load_weblog}}, days AS (SELECT DISTINCT day FROM log)
SELECT days.day, count(DISTINCT uid) AS users
FROM days LEFT JOIN log ON log.day::DATE BETWEEN days.day::DATE - 6 AND days.day::DATE
GROUP BY days.day
