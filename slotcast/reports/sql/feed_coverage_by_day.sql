-- uses: flight_estimates, first_landings
SELECT airport, coalesce(landed_at, greatest(tfm_timestamp, tbfm_timestamp))::DATE AS flight_date,
       count(*) AS flights,
       count(tfm_timestamp) FILTER (tbfm_timestamp IS NULL) AS tfm_only,
       count(tbfm_timestamp) FILTER (tfm_timestamp IS NULL) AS tbfm_only,
       count(tfm_timestamp) FILTER (tbfm_timestamp IS NOT NULL) AS both_feeds,
       count(*) FILTER (tfm_timestamp IS NULL AND tbfm_timestamp IS NULL) AS no_feed,
       count(landed_at) AS landed
FROM flight_estimates
FULL JOIN first_landings USING (airport, gufi)
WHERE gufi != ''
GROUP BY ALL
