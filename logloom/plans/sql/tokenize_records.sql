WITH {{split_words}}
SELECT topic, part, pos, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS idx, unnest(t) AS word
FROM record_tokens
