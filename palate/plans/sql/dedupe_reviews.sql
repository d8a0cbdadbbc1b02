-- The feed without exact repeats of whole rows.
SELECT DISTINCT review_id, user_id, business_id, stars, useful, text, date, ingested_at FROM reviews
