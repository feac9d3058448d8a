WITH {{load_weblog}}
SELECT ip, uid, access_time, url,
       CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(d AS DATE) IS NOT NULL THEN d ELSE day END AS day
FROM (SELECT *, replace(substr(access_time, 1, 10), '/', '-') AS d FROM log)
