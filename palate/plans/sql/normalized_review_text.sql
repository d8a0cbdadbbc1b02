-- One normalised text per current review ('' when it has no tokens).
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)
SELECT review_id,
       array_to_string(list_filter(list_transform(regexp_extract_all(coalesce(text, ''), '\S+'),
                                                  lambda t: lower(regexp_replace(t, '[^A-Za-z]', '', 'g'))),
                                   lambda t: t <> ''), ' ') AS text
FROM cur
