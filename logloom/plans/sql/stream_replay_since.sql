WITH starts AS (
  SELECT topic, part, min(pos) AS first FROM word_records WHERE ts >= TIMESTAMP '2025-03-15 00:00:00' GROUP BY topic, part
)
SELECT DISTINCT topic, part, pos, ts, msg_key, value FROM word_records JOIN starts USING (topic, part) WHERE pos >= first
