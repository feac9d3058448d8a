WITH {{split_rules}}, {{load_weblog}},
parted AS (
  SELECT day, CASE WHEN ip = '' THEN [''] WHEN rtrim(ip, '.') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(ip, '.'), '.') END AS parts
  FROM active
),
numbered AS (
  SELECT day, CASE WHEN parts IS NOT NULL AND len(list_filter(parts, lambda x: NOT regexp_full_match(x, '[0-9]+'))) = 0
              THEN list_reduce(list_prepend(0::BIGINT, list_transform(parts, lambda x: try_cast(x AS BIGINT))), lambda a, x: (a << 8) | x) END AS num
  FROM parted
)
SELECT day, coalesce(province, '未知') AS province, count(*) AS users
FROM numbered LEFT JOIN rules ON num BETWEEN ip_start AND ip_end GROUP BY ALL
