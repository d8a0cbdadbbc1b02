-- Current reviews of any rating per business.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)
SELECT business_id, count(*)::BIGINT AS n FROM cur WHERE business_id IS NOT NULL GROUP BY business_id
