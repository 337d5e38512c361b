-- uses: movements
SELECT airport, split, direction, time_bucket(INTERVAL 15 MINUTE, moved_at) AS bucket_start,
       count(DISTINCT (gufi, moved_at)) AS movements
FROM movements
GROUP BY ALL
