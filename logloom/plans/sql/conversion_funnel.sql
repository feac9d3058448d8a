WITH {{load_weblog}}, {{timed_clicks}},
clicks AS (SELECT uid, ts, split_part(url, '?', 1) AS page FROM timed WHERE url IS NOT NULL),
s1 AS (SELECT uid, min(ts) AS t FROM clicks WHERE page = '/course/list' GROUP BY uid),
s2 AS (SELECT uid, min(ts) AS t FROM clicks JOIN s1 USING (uid) WHERE page = '/course/detail' AND ts > t GROUP BY uid),
s3 AS (SELECT uid, min(ts) AS t FROM clicks JOIN s2 USING (uid) WHERE page = '/cart' AND ts > t GROUP BY uid),
s4 AS (SELECT uid, min(ts) AS t FROM clicks JOIN s3 USING (uid) WHERE page = '/order/submit' AND ts > t GROUP BY uid)
SELECT 1 AS step, '/course/list' AS page, count(*) AS users FROM s1
UNION ALL SELECT 2, '/course/detail', count(*) FROM s2
UNION ALL SELECT 3, '/cart', count(*) FROM s3
UNION ALL SELECT 4, '/order/submit', count(*) FROM s4
