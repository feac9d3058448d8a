WITH {{load_weblog}}
SELECT uid, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days, count(*) AS lines
FROM log WHERE uid IS NOT NULL GROUP BY uid
