-- Open restaurants with at least 1000 current reviews.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
counts AS (SELECT business_id, count(*)::BIGINT AS n FROM cur WHERE business_id IS NOT NULL GROUP BY business_id),
rest AS (SELECT DISTINCT business_id FROM businesses WHERE is_open = 1 AND contains(categories, 'Restaurant'))
SELECT c.business_id, c.n FROM counts c JOIN rest USING (business_id) WHERE c.n >= 1000
