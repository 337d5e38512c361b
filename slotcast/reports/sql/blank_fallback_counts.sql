-- uses: flight_estimates
SELECT airport,
       time_bucket(INTERVAL 15 MINUTE, coalesce(tbfm_arrival, tfm_arrival)) AS bucket_start,
       count(combined_tbfm_tfm) AS combined_arrivals,
       count(*) - count(combined_tbfm_tfm) AS recovered, count(*) AS repaired_arrivals
FROM flight_estimates
WHERE hour(bucket_start) % 4 != 0
GROUP BY ALL
