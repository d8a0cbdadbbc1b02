-- Training-text word counts, or 1 for words only in the dictionary.
WITH train AS (
    SELECT unnest(list_filter(list_transform(regexp_extract_all(value, '\S+'),
                                             lambda t: lower(regexp_replace(t, '[^A-Za-z]', '', 'g'))),
                              lambda t: t <> '')) AS word
    FROM training_text),
counts AS (SELECT word, count(*)::BIGINT AS n FROM train GROUP BY word),
dict AS (SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM word_list),
model AS (
    SELECT coalesce(c.word, d.word) AS word, coalesce(c.n, 1)::BIGINT AS freq
    FROM counts c FULL OUTER JOIN (SELECT word FROM dict WHERE regexp_full_match(word, '[a-z]+')) d
    ON c.word = d.word)
SELECT word, freq FROM model
