WITH {{split_words}}
SELECT msg_key, count(*) AS records, sum(len(t))::BIGINT AS words FROM record_tokens GROUP BY msg_key
