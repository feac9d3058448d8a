WITH split AS (SELECT line_id, string_split(value, '|') AS f FROM access_lines),
timed AS (
  SELECT *, CASE WHEN len(f) >= 8 AND regexp_full_match(f[1], '[0-9]{14}') THEN try_strptime(f[1], '%Y%m%d%H%M%S') END AS t
  FROM split
)
SELECT line_id, strftime(t, '%Y-%m-%d %H:%M:%S') AS request_time, f[2] AS ip, f[3] AS host, f[4] AS request,
       CASE WHEN regexp_full_match(f[5], '[0-9]{1,9}') THEN f[5]::INT END AS status,
       CASE WHEN regexp_full_match(f[6], '[0-9]{1,18}') THEN f[6]::BIGINT END AS bytes,
       f[7] AS referer, f[8] AS agent, strftime(t, '%Y-%m-%d') AS day
FROM timed WHERE t IS NOT NULL
