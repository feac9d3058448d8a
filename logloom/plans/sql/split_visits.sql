-- Shared fragment: visit lines split on '/' (trailing empty fields dropped) into subject and teacher.
visit_fields AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, '/') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '/'), '/') END AS f
  FROM visit_urls
),
visit_parsed AS (
  SELECT line_id,
         CASE WHEN len(f) >= 4 THEN split_part(f[3], '.', 1) END AS subject,
         CASE WHEN len(f) >= 4 THEN f[4] END AS teacher,
         len(f) >= 4 AS valid
  FROM visit_fields
),
pair_counts AS (
  SELECT subject, teacher, count(*) AS cnts FROM visit_parsed WHERE valid GROUP BY subject, teacher
)
