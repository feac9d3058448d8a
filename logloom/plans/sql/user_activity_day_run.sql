WITH {{load_weblog}}
SELECT ip, uid, access_time, url, day FROM fresh WHERE day = '2025-03-15'
