-- Dictionary words trimmed of white space, lower-cased, non-empty, distinct.
SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word
FROM word_list
WHERE lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) <> ''
