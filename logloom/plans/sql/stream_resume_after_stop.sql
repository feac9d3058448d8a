WITH {{split_words}}
SELECT word, cnts FROM word_counts
