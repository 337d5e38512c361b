-- uses: movement_counts
WITH live_days AS (
    SELECT * FROM movement_counts
    WHERE split = 'train'
    QUALIFY sum(movements) OVER (PARTITION BY airport, direction, bucket_start::DATE) > 0
)
SELECT airport, direction, (isodow(bucket_start) - 1)::INT AS day_of_week,
       (hour(bucket_start) * 60 + minute(bucket_start))::INT AS minute_of_day,
       count(*) AS n_buckets, avg(movements) AS mean_movements,
       median(movements) AS median_movements, max(movements) AS max_movements
FROM live_days
GROUP BY ALL
