-- uses: movements
SELECT airport, split, direction, gufi, count(*) AS reports,
       count(DISTINCT moved_at) AS distinct_times,
       count(DISTINCT time_bucket(INTERVAL 15 MINUTE, moved_at)) AS distinct_buckets,
       min(moved_at) AS first_time, max(moved_at) AS last_time
FROM movements
WHERE gufi != ''
GROUP BY ALL
HAVING distinct_times > 1
