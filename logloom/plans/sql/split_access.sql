-- Shared fragment: every access line with its IP text and folded number.
access_fields AS (
  SELECT line_id, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '|'), '|') END AS f
  FROM access_lines
),
access_ip AS (
  SELECT line_id, value, f, f[2] AS ip,
         CASE WHEN f[2] IS NULL THEN NULL
              WHEN f[2] = '' THEN ['']
              WHEN rtrim(f[2], '.') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(f[2], '.'), '.') END AS parts
  FROM access_fields
),
access_parsed AS (
  SELECT line_id, value, f, ip,
         CASE WHEN parts IS NOT NULL
                   AND len(list_filter(parts, lambda x: NOT regexp_full_match(x, '[0-9]+'))) = 0
              THEN list_reduce(list_prepend(0::BIGINT, list_transform(parts, lambda x: CAST(x AS BIGINT))),
                               lambda a, x: (a << 8) | x)
         END AS ip_num
  FROM access_ip
),
points AS (
  SELECT line_id, f, ip, ip_num FROM access_parsed WHERE ip_num IS NOT NULL
),
labelled AS (
  SELECT p.line_id, p.f, p.ip, p.ip_num, coalesce(r.province, '未知') AS province
  FROM points p LEFT JOIN rules r ON p.ip_num BETWEEN r.ip_start AND r.ip_end
)
