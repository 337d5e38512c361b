-- uses: flight_estimates, first_landings
SELECT airport, gufi,
       coalesce(tfm_timestamp, tbfm_timestamp) IS NOT NULL AS estimated,
       landed_at,
       date_diff('second', landed_at, tfm_arrival) AS tfm_error_seconds,
       date_diff('second', landed_at, tbfm_arrival) AS tbfm_error_seconds,
       date_diff('second', landed_at, combined_tbfm_tfm) AS combined_error_seconds
FROM flight_estimates FULL JOIN first_landings USING (airport, gufi)
