-- Shared fragment: distinct records and their tokens (single spaces, trailing empty tokens dropped).
records AS (
  SELECT DISTINCT ON (topic, part, pos) topic, part, pos, ts, msg_key, value FROM word_records
),
record_tokens AS (
  SELECT topic, part, pos, ts, msg_key, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM records
),
words AS (
  SELECT topic, part, pos, ts, msg_key, unnest(t) AS word FROM record_tokens
),
word_counts AS (
  SELECT word, count(*) AS cnts FROM words GROUP BY word
)
