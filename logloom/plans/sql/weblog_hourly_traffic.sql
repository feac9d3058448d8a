WITH {{load_weblog}}
SELECT day, CAST(substr(access_time, 12, 2) AS INTEGER) AS hour, count(*) AS lines, count(DISTINCT uid) AS users
FROM log
WHERE length(access_time) >= 13 AND regexp_full_match(substr(access_time, 12, 2), '[0-9]{2}')
GROUP BY ALL
