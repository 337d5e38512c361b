-- uses: movements, forecast_counts
WITH gaps AS (
    SELECT airport, moved_at AS gap_start,
           lead(moved_at) OVER (PARTITION BY airport ORDER BY moved_at) AS gap_end
    FROM movements
    WHERE split = 'train'
    QUALIFY gap_end > gap_start + INTERVAL 3 HOUR
)
SELECT airport, gap_start, gap_end, count(*) AS zero_label_buckets,
       sum(combined_arrivals)::BIGINT AS expected_arrivals
FROM gaps
JOIN forecast_counts USING (airport)
WHERE split = 'train' AND bucket_start > gap_start AND bucket_start + INTERVAL 15 MINUTE <= gap_end
GROUP BY ALL
HAVING expected_arrivals > 0
