-- Shared fragment, after load_weblog: clicks with a user and a real time.
timed AS (
  SELECT uid, url, t, try_strptime(t, '%Y-%m-%d %H:%M:%S') AS ts
  FROM (SELECT uid, url, translate(substr(access_time, 1, 19), '/T', '- ') AS t FROM log WHERE uid IS NOT NULL)
  WHERE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
