WITH {{load_weblog}},
gone AS (
  SELECT uid FROM log WHERE uid IS NOT NULL GROUP BY uid
  HAVING date_diff('day', max(day)::DATE, (SELECT max(day)::DATE FROM log)) > 14
),
stored AS (
  SELECT 'web_log' AS table_name, uid FROM log
  UNION ALL SELECT 'active_day', uid FROM active
  UNION ALL SELECT 'new_day', uid FROM fresh
  UNION ALL SELECT DISTINCT 'history', uid FROM log WHERE uid IS NOT NULL
)
SELECT table_name, count(gone.uid) AS removed, count(*) - count(gone.uid) AS kept
FROM stored LEFT JOIN gone USING (uid) GROUP BY table_name
