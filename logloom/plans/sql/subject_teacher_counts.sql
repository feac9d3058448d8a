WITH {{split_visits}}
SELECT subject, teacher, cnts FROM pair_counts
