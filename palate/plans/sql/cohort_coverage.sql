-- Per user with at least 3 positive reviews: how many of them are of open restaurants with at least 3 reviews.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
candidates AS (
    SELECT business_id FROM cur
    WHERE business_id IN (SELECT business_id FROM businesses WHERE is_open = 1 AND contains(categories, 'Restaurant'))
    GROUP BY business_id HAVING count(*) >= 3
),
positive AS (
    SELECT user_id, business_id FROM cur
    WHERE user_id IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(stars, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                        THEN CAST(regexp_replace(stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 3
)
SELECT user_id, count(*)::BIGINT AS n_positive, count(c.business_id)::BIGINT AS n_covered,
       count(c.business_id) / count(*) AS share
FROM positive LEFT JOIN candidates c USING (business_id)
GROUP BY user_id HAVING count(*) >= 3
