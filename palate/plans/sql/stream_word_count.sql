-- Word counts over every delivered review text (repeats included).
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS word FROM reviews WHERE text IS NOT NULL)
GROUP BY word
