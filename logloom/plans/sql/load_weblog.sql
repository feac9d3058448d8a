-- Shared fragment: click lines loaded with Hive text rules, daily active rows and new rows.
raw_fields AS (
  SELECT day, value, string_split(value, ',') AS f FROM weblog_lines
),
log AS (
  SELECT nullif(f[1], '\N') AS ip, nullif(f[2], '\N') AS uid, nullif(f[3], '\N') AS access_time,
         nullif(f[4], '\N') AS url, day
  FROM raw_fields
),
active AS (
  SELECT ip, uid, access_time, url, day FROM (
    SELECT *, row_number() OVER (PARTITION BY day, uid
                                 ORDER BY access_time DESC NULLS LAST, ip ASC NULLS LAST, url ASC NULLS LAST) AS rn
    FROM log
  ) WHERE rn = 1
),
fresh AS (
  SELECT a.* FROM active a
  WHERE a.uid IS NULL
     OR NOT EXISTS (SELECT 1 FROM active b WHERE b.uid = a.uid AND b.day < a.day)
)
