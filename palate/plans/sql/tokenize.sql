-- White-space tokens of current reviews with 0-based positions.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
lists AS (SELECT review_id, regexp_extract_all(coalesce(text, ''), '\S+') AS toks FROM cur)
SELECT review_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token
FROM lists
