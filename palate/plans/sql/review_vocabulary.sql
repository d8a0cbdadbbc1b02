-- Occurrences and reviews per normalised token.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
toks AS (
    SELECT review_id, unnest(list_filter(
        list_transform(regexp_extract_all(coalesce(text, ''), '\S+'),
                       lambda t: lower(regexp_replace(t, '[^A-Za-z]', '', 'g'))),
        lambda t: t <> '')) AS token
    FROM cur)
SELECT token, count(*)::BIGINT AS occurrences, count(DISTINCT review_id)::BIGINT AS reviews
FROM toks GROUP BY token
