-- Open restaurants kept when the md5 hash of '7:' || business_id, as a fraction of 2^32, is below 0.1.
WITH rest AS (
    SELECT business_id, min(name) AS name FROM businesses
    WHERE is_open = 1 AND contains(categories, 'Restaurant') AND business_id IS NOT NULL
    GROUP BY business_id)
SELECT business_id, name FROM rest
WHERE ('0x' || substr(md5('7:' || business_id), 1, 8))::BIGINT / 4294967296.0 < 0.1
