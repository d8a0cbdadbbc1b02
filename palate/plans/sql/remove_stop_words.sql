-- Normalised tokens that are not stop words, renumbered per review.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
lists AS (
    SELECT review_id,
           list_filter(list_transform(regexp_extract_all(coalesce(text, ''), '\S+'),
                                      lambda t: lower(regexp_replace(t, '[^A-Za-z]', '', 'g'))),
                       lambda t: t <> '') AS toks
    FROM cur),
toks AS (SELECT review_id, generate_subscripts(toks, 1) AS p, unnest(toks) AS token FROM lists),
kept AS (SELECT * FROM toks WHERE token NOT IN (SELECT lower(word) FROM stop_words))
SELECT review_id, (row_number() OVER (PARTITION BY review_id ORDER BY p) - 1)::INTEGER AS pos, token
FROM kept
