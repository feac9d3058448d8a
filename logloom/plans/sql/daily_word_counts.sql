WITH {{split_words}}
SELECT strftime(ts, '%Y-%m-%d') AS day, word, count(*) AS cnts FROM words GROUP BY ALL
