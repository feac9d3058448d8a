WITH {{load_weblog}},
repeats AS (SELECT day, count(*) - count(DISTINCT value) AS repeated FROM weblog_lines GROUP BY day)
SELECT day, count(*) AS lines, any_value(repeated) AS repeated, count(*) FILTER (coalesce(uid, '') = '') AS no_user,
       count(*) FILTER (length(access_time) >= 10 AND replace(substr(access_time, 1, 10), '/', '-') <> day) AS late
FROM log JOIN repeats USING (day) GROUP BY day
