WITH {{split_words}}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY cnts DESC, word) AS BIGINT) AS pos, word, cnts FROM word_counts
) WHERE pos <= 20
