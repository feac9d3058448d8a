WITH {{load_weblog}}, {{timed_clicks}},
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY uid ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM timed
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY uid ORDER BY ts) AS session_no FROM marked)
SELECT uid, min(t) AS session_start, max(t) AS session_end, count(*) AS clicks FROM numbered GROUP BY uid, session_no
