WITH {{load_weblog}}
SELECT ip, uid, access_time, url, day FROM active
