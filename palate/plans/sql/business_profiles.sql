-- Joined review texts of open restaurants with at least 1000 current reviews.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
rest AS (SELECT * FROM cur WHERE business_id IN (
    SELECT business_id FROM businesses WHERE is_open = 1 AND contains(categories, 'Restaurant'))),
popular AS (SELECT business_id FROM rest GROUP BY business_id HAVING count(*) >= 1000)
SELECT business_id, coalesce(string_agg(nullif(text, ''), ' ' ORDER BY review_id), '') AS reviews
FROM rest WHERE business_id IN (SELECT business_id FROM popular) GROUP BY business_id
