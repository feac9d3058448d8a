-- Shared fragment: every rule line split on '|' with trailing empty fields dropped.
rule_fields AS (
  SELECT rule_no, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '|'), '|') END AS f
  FROM ip_rule_lines
),
parsed_rules AS (
  SELECT rule_no, CAST(f[3] AS BIGINT) AS ip_start, CAST(f[4] AS BIGINT) AS ip_end, f[7] AS province
  FROM rule_fields
  WHERE len(f) >= 7 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
),
rules AS (
  SELECT DISTINCT ip_start, ip_end, province FROM parsed_rules
)
