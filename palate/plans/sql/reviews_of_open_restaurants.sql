-- Current reviews of open restaurants, stars as delivered.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)
SELECT review_id, business_id, stars, text FROM cur
WHERE business_id IN (SELECT business_id FROM businesses
                      WHERE is_open = 1 AND contains(categories, 'Restaurant'))
