-- Tokens reduced to lower-case ASCII letters, empties dropped, renumbered.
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
    FROM cur)
SELECT review_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token
FROM lists
