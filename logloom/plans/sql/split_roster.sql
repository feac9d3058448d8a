-- Shared fragment: roster lines split on single spaces (trailing empty fields dropped) and typed.
roster_fields AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM roster_lines
),
roster AS (
  SELECT line_id, f,
         len(f) >= 3 AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+') AS valid
  FROM roster_fields
)
