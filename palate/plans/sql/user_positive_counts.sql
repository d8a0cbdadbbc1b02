-- Positive current reviews per user.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)
SELECT user_id, count(*)::BIGINT AS n FROM cur
WHERE user_id IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(stars, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 3
GROUP BY user_id
