WITH {{load_weblog}}, {{timed_clicks}},
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY uid ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM timed
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY uid ORDER BY ts) AS session_no FROM marked),
visits AS (SELECT min(ts) AS a, max(ts) AS b FROM numbered GROUP BY uid, session_no),
moments AS (
  SELECT DISTINCT a AS m FROM visits
  UNION SELECT DISTINCT date_trunc('day', b) FROM visits WHERE date_trunc('day', b) > a
),
counted AS (SELECT m, count(*) AS n FROM moments JOIN visits ON m BETWEEN a AND b GROUP BY m)
SELECT strftime(m, '%Y-%m-%d') AS day, n AS visits, strftime(m, '%Y-%m-%d %H:%M:%S') AS peak_time
FROM counted QUALIFY row_number() OVER (PARTITION BY date_trunc('day', m) ORDER BY n DESC, m) = 1
