-- uses: hourly_estimates
WITH buckets AS (
    SELECT *, anchor + to_minutes(15 * horizon) AS bucket_start
    FROM (SELECT *, unnest(range(12))::INT AS horizon FROM hourly_estimates)
)
SELECT airport, anchor AS issued_until, horizon, bucket_start,
       count(*) FILTER (time_bucket(INTERVAL 15 MINUTE, tfm_arrival) = bucket_start)
           AS tfm_arrivals,
       count(*) FILTER (time_bucket(INTERVAL 15 MINUTE, tbfm_arrival) = bucket_start)
           AS tbfm_arrivals,
       count(*) FILTER (time_bucket(INTERVAL 15 MINUTE, combined_tbfm_tfm) = bucket_start)
           AS combined_arrivals
FROM buckets
GROUP BY ALL
