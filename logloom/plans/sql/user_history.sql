WITH {{load_weblog}}
SELECT uid, min(day) AS first_day FROM fresh WHERE uid IS NOT NULL GROUP BY uid
