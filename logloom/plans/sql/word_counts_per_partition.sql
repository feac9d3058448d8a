WITH {{split_words}}
SELECT part, count(*) AS records, sum(len(t))::BIGINT AS words,
       count(*) FILTER (WHERE len(t) = 0 OR (len(t) = 1 AND t[1] = '')) AS empty_records
FROM record_tokens GROUP BY part
