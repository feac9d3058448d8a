WITH {{load_weblog}}
SELECT * FROM (
  SELECT day, value,
         CASE WHEN len(f) <> 4 THEN 'fields'
              WHEN f[2] = '' OR f[2] = '\N' THEN 'uid'
              WHEN NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'time'
              WHEN f[4] = '' OR f[4] = '\N' THEN 'url'
         END AS reason
  FROM raw_fields
) WHERE reason IS NOT NULL
