SELECT DISTINCT ON (topic, part, pos) topic, part, pos, ts, msg_key, value FROM word_records
