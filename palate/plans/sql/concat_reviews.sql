-- All current review texts per business, joined by spaces in review_id order.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)
SELECT business_id,
       coalesce(string_agg(nullif(text, ''), ' ' ORDER BY review_id), '') AS reviews
FROM cur WHERE business_id IS NOT NULL GROUP BY business_id
