-- Case-sensitive counts of runs of ASCII letters, digits and underscore in the training lines.
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS word FROM training_text)
GROUP BY word
