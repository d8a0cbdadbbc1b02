-- Valid current reviews: ids present and stars a number in [1, 5].
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
parsed AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(stars, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM cur)
SELECT review_id, user_id, business_id, v AS stars, useful, text, date, ingested_at
FROM parsed
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND v BETWEEN 1 AND 5
