-- Current reviews failing validation, with the first failed rule.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
parsed AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(stars, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM cur),
reasons AS (
    SELECT review_id, stars,
           CASE WHEN user_id IS NULL THEN 'missing_user'
                WHEN business_id IS NULL THEN 'missing_business'
                WHEN v IS NULL OR v < 1 OR v > 5 THEN 'bad_stars' END AS reason
    FROM parsed)
SELECT review_id, stars, reason FROM reasons WHERE reason IS NOT NULL
