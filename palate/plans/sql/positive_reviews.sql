-- Current reviews (latest ingested_at per review_id) rated strictly above 3.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
parsed AS (SELECT review_id, user_id, business_id, CASE WHEN regexp_full_match(regexp_replace(stars, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS stars, text FROM cur)
SELECT review_id, user_id, business_id, stars, text FROM parsed WHERE stars > 3
