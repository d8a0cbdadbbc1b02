WITH latest AS (
  SELECT review_id, arg_max(text, ingested_at) FILTER (WHERE true) AS ignored, max(ingested_at) AS at FROM reviews GROUP BY review_id
), current AS (
  SELECT DISTINCT r.review_id, r.text FROM reviews r JOIN latest l ON r.review_id = l.review_id AND r.ingested_at = l.at
), tokens AS (
  SELECT list_filter(list_transform(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+'),
                                    lambda t: lower(regexp_replace(t, '[^A-Za-z]', '', 'g'))), lambda t: t <> '') AS w
  FROM current
), pairs AS (
  SELECT w[i] AS first, w[i + 1] AS second, count(*) AS n
  FROM (SELECT w, unnest(range(1, len(w))) AS i FROM tokens) GROUP BY ALL
), counted AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY first) AS DOUBLE) AS r, CAST(sum(n) OVER (PARTITION BY second) AS DOUBLE) AS q,
         CAST(sum(n) OVER () AS DOUBLE) AS total FROM pairs
), scored AS (
  SELECT first, second, n, round(2 * (
           n * ln(n / (r * q / total))
           + CASE WHEN r > n THEN (r - n) * ln((r - n) / (r * (total - q) / total)) ELSE 0 END
           + CASE WHEN q > n THEN (q - n) * ln((q - n) / ((total - r) * q / total)) ELSE 0 END
           + CASE WHEN total - r - q + n > 0 THEN (total - r - q + n) * ln((total - r - q + n) / ((total - r) * (total - q) / total)) ELSE 0 END), 6) AS score
  FROM counted WHERE n >= 5 AND n * total > r * q
)
SELECT first, second, n, score FROM scored
WHERE score >= 10.83 AND first NOT IN (SELECT word FROM stop_words) AND second NOT IN (SELECT word FROM stop_words)
