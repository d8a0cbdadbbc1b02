-- Each distinct normalised review token and its correction: the most frequent
-- model word at Damerau-Levenshtein distance 1, ties to the lowest word.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
train AS (
    SELECT unnest(list_filter(list_transform(regexp_extract_all(value, '\S+'),
                                             lambda t: lower(regexp_replace(t, '[^A-Za-z]', '', 'g'))),
                              lambda t: t <> '')) AS word
    FROM training_text),
counts AS (SELECT word, count(*)::BIGINT AS n FROM train GROUP BY word),
dict AS (SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM word_list),
model AS (
    SELECT coalesce(c.word, d.word) AS word, coalesce(c.n, 1)::BIGINT AS freq
    FROM counts c FULL OUTER JOIN (SELECT word FROM dict WHERE regexp_full_match(word, '[a-z]+')) d
    ON c.word = d.word),
toks AS (
    SELECT DISTINCT unnest(list_filter(
        list_transform(regexp_extract_all(coalesce(text, ''), '\S+'),
                       lambda t: lower(regexp_replace(t, '[^A-Za-z]', '', 'g'))),
        lambda t: t <> '')) AS token
    FROM cur),
unknown AS (SELECT token FROM toks WHERE length(token) BETWEEN 3 AND 30
            AND token NOT IN (SELECT word FROM model)),
cands AS (
    SELECT u.token, m.word, m.freq FROM unknown u JOIN model m
    ON abs(length(u.token) - length(m.word)) <= 1 AND damerau_levenshtein(u.token, m.word) = 1),
best AS (SELECT token, arg_min(word, (-freq, word)) AS corrected FROM cands GROUP BY token)
SELECT t.token, coalesce(b.corrected, t.token) AS corrected FROM toks t LEFT JOIN best b USING (token)
