-- Open businesses whose categories contain 'Restaurant' (case-sensitive), lowest name.
SELECT business_id, min(name) AS name
FROM businesses
WHERE is_open = 1 AND contains(categories, 'Restaurant') AND business_id IS NOT NULL
GROUP BY business_id
