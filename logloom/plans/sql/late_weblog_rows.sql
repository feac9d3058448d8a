WITH {{load_weblog}}
SELECT * FROM (
  SELECT ip, uid, access_time, url, day, replace(substr(access_time, 1, 10), '/', '-') AS access_day FROM log
) WHERE length(access_time) >= 10 AND access_day <> day
