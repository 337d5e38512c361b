-- uses: point_in_time_estimates
WITH forecasts AS (
    SELECT airport, anchor, time_bucket(INTERVAL 15 MINUTE, combined_tbfm_tfm) AS bucket_start,
           count(*) AS flights
    FROM point_in_time_estimates
    WHERE combined_tbfm_tfm >= anchor
    GROUP BY ALL
)
SELECT airport, bucket_start, count(*) AS versions, max(anchor) AS last_anchor,
       last(flights ORDER BY anchor) AS prediction,
       first(flights ORDER BY anchor) AS first_prediction
FROM forecasts
GROUP BY ALL
