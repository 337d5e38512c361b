-- uses: point_in_time_estimates, first_landings
WITH slips AS (
    SELECT airport, (date_diff('minute', anchor, combined_tbfm_tfm) // 15)::INT AS horizon,
           greatest(-4, least(4, date_diff('minute',
                                           time_bucket(INTERVAL 15 MINUTE, combined_tbfm_tfm),
                                           time_bucket(INTERVAL 15 MINUTE, landed_at)) // 15))::INT
               AS slip,
           count(*) AS flights
    FROM point_in_time_estimates
    JOIN first_landings USING (airport, gufi)
    WHERE combined_tbfm_tfm >= anchor AND combined_tbfm_tfm < anchor + INTERVAL 3 HOUR
    GROUP BY ALL
)
SELECT *, flights / sum(flights) OVER (PARTITION BY airport, horizon) AS flight_share FROM slips
