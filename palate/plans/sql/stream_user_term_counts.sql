-- Normalised term counts per user over positive current reviews.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
toks AS (
    SELECT user_id, unnest(list_filter(
        list_transform(regexp_extract_all(coalesce(text, ''), '\S+'),
                       lambda t: lower(regexp_replace(t, '[^A-Za-z]', '', 'g'))),
        lambda t: t <> '')) AS term
    FROM cur WHERE user_id IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(stars, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 3)
SELECT user_id, term, count(*)::BIGINT AS tf FROM toks GROUP BY user_id, term
